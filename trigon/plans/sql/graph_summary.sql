-- One-row profile of the follow graph.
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
)
SELECT n_vertices, n_edges, n_loop_vertices, n_wedges, n_triangles, n_triangle_vertices,
       CASE WHEN n_wedges > 0 THEN 3.0 * n_triangles / n_wedges END AS transitivity
FROM (
  SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM deg) AS n_vertices,
    (SELECT CAST(count(*) AS BIGINT) FROM e) AS n_edges,
    (SELECT CAST(count(DISTINCT follower_id) AS BIGINT) FROM follows
      WHERE follower_id IS NOT NULL AND follower_id = followee_id) AS n_loop_vertices,
    (SELECT CAST(coalesce(sum(degree * (degree - 1) / 2), 0) AS BIGINT) FROM deg) AS n_wedges,
    (SELECT CAST(count(*) AS BIGINT) FROM tri) AS n_triangles,
    (SELECT CAST(count(DISTINCT x) AS BIGINT) FROM (SELECT a AS x FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)) AS n_triangle_vertices
)
