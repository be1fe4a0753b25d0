-- Each vertex that stays, with its triangles in the whole graph and without the suspended accounts.
WITH e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
gone AS (SELECT user_id AS x FROM accounts WHERE status = 'suspended'),
tri AS (
  SELECT a.u AS a, a.v AS b, b.v AS c
  FROM e a JOIN e b ON a.u = b.u AND a.v < b.v JOIN e c ON c.u = a.v AND c.v = b.v
),
marked AS (
  SELECT a, b, c, a IN (SELECT x FROM gone) OR b IN (SELECT x FROM gone) OR c IN (SELECT x FROM gone) AS touched
  FROM tri
),
corners AS (
  SELECT a AS vertex, touched FROM marked
  UNION ALL SELECT b, touched FROM marked
  UNION ALL SELECT c, touched FROM marked
),
counts AS (
  SELECT vertex, count(*) AS n, count(*) FILTER (WHERE NOT touched) AS n_left FROM corners GROUP BY vertex
),
vertices AS (SELECT u AS vertex FROM e UNION SELECT v FROM e)
SELECT vertex,
       CAST(coalesce(n, 0) AS BIGINT) AS n_triangles_before,
       CAST(coalesce(n_left, 0) AS BIGINT) AS n_triangles_after
FROM vertices LEFT JOIN counts USING (vertex)
WHERE vertex NOT IN (SELECT x FROM gone)
