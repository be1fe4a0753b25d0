-- Line counts by kind, first bad line and validity of every uploaded file.
WITH tok AS (SELECT path, line_no, string_split_regex(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS t FROM upload_lines),
k AS (SELECT path, line_no, t, CASE WHEN len(t) < 2 THEN 'skipped'
       WHEN regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
            AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL THEN 'edge'
       ELSE 'bad' END AS kind FROM tok)
SELECT path,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE kind = 'skipped') AS BIGINT) AS n_skipped,
       CAST(count(*) FILTER (WHERE kind = 'edge') AS BIGINT) AS n_edges,
       CAST(count(*) FILTER (WHERE kind = 'bad') AS BIGINT) AS n_bad,
       CAST(min(line_no) FILTER (WHERE kind = 'bad') AS BIGINT) AS first_bad_line,
       count(*) FILTER (WHERE kind = 'bad') = 0 AS valid
FROM k GROUP BY path
