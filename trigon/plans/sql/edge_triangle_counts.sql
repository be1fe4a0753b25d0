-- Triangles credited to the edge opposite their lowest vertex.
WITH e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
tri AS (
  SELECT x.u AS a, x.v AS b, y.v AS c
  FROM e x JOIN e y ON x.u = y.u AND x.v < y.v
           JOIN e z ON z.u = x.v AND z.v = y.v
)
SELECT e.u, e.v, CAST(coalesce(t.n, 0) AS BIGINT) AS n_triangles
FROM e LEFT JOIN (SELECT b AS u, c AS v, count(*) AS n FROM tri GROUP BY b, c) t ON t.u = e.u AND t.v = e.v
