-- Edges and triangles of the follows made within each Monday-aligned UTC week.
WITH r AS (
  SELECT CAST(floor(epoch_us(followed_at) / 86400000000) AS BIGINT) AS d, follower_id AS s, followee_id AS t
  FROM follows
  WHERE followed_at IS NOT NULL AND follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
e AS (
  SELECT DISTINCT d - ((d - 4) % 7 + 7) % 7 AS wk, least(s, t) AS u, greatest(s, t) AS v FROM r
),
tri AS (
  SELECT x.wk FROM e x JOIN e y ON x.wk = y.wk AND x.u = y.u AND x.v < y.v
                   JOIN e z ON z.wk = x.wk AND z.u = x.v AND z.v = y.v
)
SELECT make_timestamp(n.wk * 86400000000) AS window_start, n.n_edges, CAST(coalesce(c.n, 0) AS BIGINT) AS n_triangles
FROM (SELECT wk, CAST(count(*) AS BIGINT) AS n_edges FROM e GROUP BY wk) n
LEFT JOIN (SELECT wk, count(*) AS n FROM tri GROUP BY wk) c ON c.wk = n.wk
