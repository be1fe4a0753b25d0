-- Shared neighbours of each edge over the union of the ends' other neighbours.
WITH e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
tri AS (
  SELECT x.u AS a, x.v AS b, y.v AS c
  FROM e x JOIN e y ON x.u = y.u AND x.v < y.v
           JOIN e z ON z.u = x.v AND z.v = y.v
),
deg AS (
  SELECT vertex, count(*) AS degree FROM (SELECT u AS vertex FROM e UNION ALL SELECT v FROM e) GROUP BY vertex
),
sup AS (
  SELECT e.u, e.v, coalesce(s.n, 0) AS support
  FROM e LEFT JOIN (
    SELECT u, v, count(*) AS n FROM (
      SELECT a AS u, b AS v FROM tri UNION ALL SELECT a, c FROM tri UNION ALL SELECT b, c FROM tri
    ) GROUP BY u, v
  ) s ON s.u = e.u AND s.v = e.v
)
SELECT s.u, s.v, CAST(s.support AS BIGINT) AS n_common,
       CASE WHEN du.degree + dv.degree - 2 - s.support <> 0
            THEN s.support / CAST(du.degree + dv.degree - 2 - s.support AS DOUBLE) END AS overlap
FROM sup s JOIN deg du ON du.vertex = s.u JOIN deg dv ON dv.vertex = s.v
