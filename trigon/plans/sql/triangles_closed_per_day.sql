-- Triangles per UTC day of their latest edge's first follow.
WITH t AS MATERIALIZED (
  SELECT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v, min(epoch_us(followed_at)) AS t
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
  GROUP BY 1, 2
)
SELECT CAST(DATE '1970-01-01' + CAST(floor(greatest(x.t, y.t, z.t) / 86400000000) AS INTEGER) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_triangles
FROM t x JOIN t y ON x.u = y.u AND x.v < y.v
         JOIN t z ON z.u = x.v AND z.v = y.v
WHERE x.t IS NOT NULL AND y.t IS NOT NULL AND z.t IS NOT NULL
GROUP BY 1
