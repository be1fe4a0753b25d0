-- Distinct edges with first follow time and distinct event count.
SELECT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v,
       min(followed_at) AS first_followed_at, CAST(count(DISTINCT event_id) AS BIGINT) AS n_events
FROM follows
WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
GROUP BY 1, 2
