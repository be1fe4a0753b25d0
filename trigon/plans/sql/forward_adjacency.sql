-- Each vertex's higher-id neighbours, ascending.
WITH e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
)
SELECT u, list(v ORDER BY v) AS nbrs FROM e GROUP BY u
