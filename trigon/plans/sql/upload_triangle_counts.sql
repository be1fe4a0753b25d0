-- Per uploaded file: valid, and for valid files its distinct edges and triangles.
WITH tok AS (SELECT path, line_no, string_split_regex(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS t FROM upload_lines),
k AS (SELECT path, line_no, t, CASE WHEN len(t) < 2 THEN 'skipped'
       WHEN regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
            AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL THEN 'edge'
       ELSE 'bad' END AS kind FROM tok),
p AS (SELECT path, CAST(t[1] AS BIGINT) AS s, CAST(t[2] AS BIGINT) AS d FROM k WHERE kind = 'edge'),
e AS (SELECT DISTINCT path, least(s, d) AS u, greatest(s, d) AS v FROM p WHERE s <> d),
tri AS (
  SELECT x.path FROM e x JOIN e y ON x.path = y.path AND x.u = y.u AND x.v < y.v
                    JOIN e z ON z.path = x.path AND z.u = x.v AND z.v = y.v
),
f AS (SELECT path, count(*) FILTER (WHERE kind = 'bad') = 0 AS valid FROM k GROUP BY path)
SELECT f.path, f.valid,
       CAST(CASE WHEN f.valid THEN coalesce((SELECT count(*) FROM e WHERE e.path = f.path), 0) END AS BIGINT) AS n_edges,
       CAST(CASE WHEN f.valid THEN coalesce((SELECT count(*) FROM tri WHERE tri.path = f.path), 0) END AS BIGINT) AS n_triangles
FROM f
