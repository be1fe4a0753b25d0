-- Distinct edges and triangles of each folder of edge_lines files.
WITH tok AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, string_split_regex(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS t FROM edge_lines),
p AS (SELECT folder, CAST(t[1] AS BIGINT) AS s, CAST(t[2] AS BIGINT) AS d FROM tok WHERE len(t) >= 2),
e AS (SELECT DISTINCT folder, least(s, d) AS u, greatest(s, d) AS v FROM p WHERE s <> d),
tri AS (
  SELECT x.folder FROM e x JOIN e y ON x.folder = y.folder AND x.u = y.u AND x.v < y.v
                      JOIN e z ON z.folder = x.folder AND z.u = x.v AND z.v = y.v
),
f AS (SELECT DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder FROM edge_lines)
SELECT f.folder,
       CAST((SELECT count(*) FROM e WHERE e.folder = f.folder) AS BIGINT) AS n_edges,
       CAST((SELECT count(*) FROM tri WHERE tri.folder = f.folder) AS BIGINT) AS n_triangles
FROM f
