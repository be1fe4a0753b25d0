-- Vertices per degree.
WITH e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
deg AS (
  SELECT vertex, count(*) AS degree FROM (SELECT u AS vertex FROM e UNION ALL SELECT v FROM e) GROUP BY vertex
)
SELECT CAST(degree AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS n_vertices FROM deg GROUP BY degree
