-- Per-edge credited counts keyed by 'u,v'.
WITH e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
tri AS (SELECT x.v AS b, y.v AS c FROM e x JOIN e y ON x.u = y.u AND x.v < y.v JOIN e z ON z.u = x.v AND z.v = y.v),
etc AS (
  SELECT e.u, e.v, coalesce(t.n, 0) AS n FROM e LEFT JOIN (SELECT b, c, count(*) AS n FROM tri GROUP BY b, c) t
  ON t.b = e.u AND t.c = e.v
)
SELECT CAST(u AS VARCHAR) || ',' || CAST(v AS VARCHAR) AS key, CAST(n AS BIGINT) AS value FROM etc
