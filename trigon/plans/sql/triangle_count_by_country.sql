-- Triangles that touch and that lie within each account country, and its transitivity.
WITH e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
tri AS (
  SELECT row_number() OVER () AS id, x.u AS a, x.v AS b, y.v AS c
  FROM e x JOIN e y ON x.u = y.u AND x.v < y.v JOIN e z ON z.u = x.v AND z.v = y.v
),
corner AS (
  SELECT id, a AS vertex FROM tri UNION ALL SELECT id, b FROM tri UNION ALL SELECT id, c FROM tri
),
home AS (SELECT user_id AS vertex, coalesce(upper(country), '') AS k, upper(country) AS country FROM accounts),
touched AS (SELECT k, id, count(*) AS n FROM corner JOIN home USING (vertex) GROUP BY k, id),
counts AS (SELECT k, count(*) AS n_triangles, count(*) FILTER (WHERE n = 3) AS n_inside FROM touched GROUP BY k),
deg AS (SELECT vertex, count(*) AS d FROM (SELECT u AS vertex FROM e UNION ALL SELECT v FROM e) GROUP BY vertex),
per AS (SELECT vertex, count(*) AS t FROM corner GROUP BY vertex),
members AS (
  SELECT k, any_value(country) AS country, coalesce(sum(t), 0) AS closed, coalesce(sum(d * (d - 1) // 2), 0) AS pairs
  FROM home LEFT JOIN deg USING (vertex) LEFT JOIN per USING (vertex) GROUP BY k
)
SELECT country, CAST(coalesce(n_triangles, 0) AS BIGINT) AS n_triangles, CAST(coalesce(n_inside, 0) AS BIGINT) AS n_inside,
       CASE WHEN pairs > 0 THEN CAST(closed AS DOUBLE) / CAST(pairs AS DOUBLE) END AS transitivity
FROM members LEFT JOIN counts USING (k)
