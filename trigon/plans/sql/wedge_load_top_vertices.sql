-- The 20 vertices with most id-ordered wedges, ties by lower id.
WITH e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
)
SELECT CAST(rank AS INTEGER) AS rank, vertex, n_forward, n_wedges FROM (
  SELECT vertex, n_forward, n_wedges, row_number() OVER (ORDER BY n_wedges DESC, vertex) AS rank
  FROM (SELECT u AS vertex, CAST(count(*) AS BIGINT) AS n_forward,
               CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS n_wedges FROM e GROUP BY u)
) WHERE rank <= 20
