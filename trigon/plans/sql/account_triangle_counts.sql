-- Degree and triangles for every account.
WITH e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
tri AS (
  SELECT x.u AS a, x.v AS b, y.v AS c
  FROM e x JOIN e y ON x.u = y.u AND x.v < y.v
           JOIN e z ON z.u = x.v AND z.v = y.v
),
deg AS (
  SELECT vertex, count(*) AS degree FROM (SELECT u AS vertex FROM e UNION ALL SELECT v FROM e) GROUP BY vertex
),
vtri AS (
  SELECT d.vertex, coalesce(t.n, 0) AS n_triangles
  FROM deg d LEFT JOIN (
    SELECT vertex, count(*) AS n FROM (SELECT a AS vertex FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
    GROUP BY vertex
  ) t ON t.vertex = d.vertex
)
SELECT a.user_id, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree, CAST(coalesce(t.n_triangles, 0) AS BIGINT) AS n_triangles
FROM accounts a LEFT JOIN deg d ON d.vertex = a.user_id LEFT JOIN vtri t ON t.vertex = a.user_id
