-- Friend pairs (each follows the other) and their triangles.
WITH d AS (
  SELECT DISTINCT follower_id AS s, followee_id AS t FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
e AS (SELECT d.s AS u, d.t AS v FROM d JOIN d r ON r.s = d.t AND r.t = d.s WHERE d.s < d.t),
tri AS (
  SELECT x.u AS a, x.v AS b, y.v AS c
  FROM e x JOIN e y ON x.u = y.u AND x.v < y.v
           JOIN e z ON z.u = x.v AND z.v = y.v
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM e) AS n_friend_edges, (SELECT CAST(count(*) AS BIGINT) FROM tri) AS n_triangles
