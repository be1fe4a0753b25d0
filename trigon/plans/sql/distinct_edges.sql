-- Distinct undirected edges of the follow graph.
WITH e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
)
SELECT u, v FROM e
