-- The credited per-edge counts summed under the key 'result'.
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
SELECT 'result' AS key, CAST(count(*) AS BIGINT) AS value FROM tri
HAVING (SELECT count(*) FROM e) > 0
