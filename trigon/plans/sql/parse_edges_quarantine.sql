-- Every edge line of the uploads with its location and ids.
WITH tok AS (SELECT path, line_no, string_split_regex(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS t FROM upload_lines),
k AS (SELECT path, line_no, t, CASE WHEN len(t) < 2 THEN 'skipped'
       WHEN regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
            AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL THEN 'edge'
       ELSE 'bad' END AS kind FROM tok)
SELECT path, line_no, CAST(t[1] AS BIGINT) AS src, CAST(t[2] AS BIGINT) AS dst FROM k WHERE kind = 'edge'
