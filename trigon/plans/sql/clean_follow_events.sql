-- Each event once, without rows that cannot form an edge.
SELECT DISTINCT event_id, follower_id, followee_id, followed_at, ingested_at, client, context
FROM follows
WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
