-- One row per follows row with both ids set and no self-follow, lower id first.
SELECT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
FROM follows
WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
