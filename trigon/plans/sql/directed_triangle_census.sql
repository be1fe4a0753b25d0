-- Triangles by pattern, from how many of the other two each user follows and is followed by.
WITH d AS (
  SELECT DISTINCT follower_id AS s, followee_id AS t FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
e AS (SELECT DISTINCT least(s, t) AS u, greatest(s, t) AS v FROM d),
tri AS (
  SELECT row_number() OVER () AS id, x.u AS a, x.v AS b, y.v AS c
  FROM e x JOIN e y ON x.u = y.u AND x.v < y.v JOIN e z ON z.u = x.v AND z.v = y.v
),
corner AS (SELECT id, unnest([a, b, c]) AS x FROM tri),
arc AS (SELECT p.id, p.x AS s, q.x AS t FROM corner p JOIN corner q ON p.id = q.id JOIN d ON d.s = p.x AND d.t = q.x),
deg AS (
  SELECT id, x, (SELECT count(*) FROM arc WHERE arc.id = corner.id AND arc.s = x) AS o,
         (SELECT count(*) FROM arc WHERE arc.id = corner.id AND arc.t = x) AS i
  FROM corner
),
kind AS (
  SELECT id, sum(o) AS arcs, min(o) AS least_o, max(o) AS most_o,
         count(*) FILTER (WHERE o = 2 AND i = 0) AS sources, count(*) FILTER (WHERE o = 0 AND i = 2) AS sinks
  FROM deg GROUP BY id
),
named AS (
  SELECT CASE WHEN arcs = 6 THEN '300' WHEN arcs = 5 THEN '210'
              WHEN arcs = 3 AND most_o = 1 THEN '030C' WHEN arcs = 3 THEN '030T'
              WHEN sources = 1 THEN '120D' WHEN sinks = 1 THEN '120U' ELSE '120C' END AS pattern
  FROM kind
)
SELECT p.pattern, CAST(count(named.pattern) AS BIGINT) AS n_triangles
FROM (SELECT unnest(['030C', '030T', '120C', '120D', '120U', '210', '300']) AS pattern) p
LEFT JOIN named ON named.pattern = p.pattern
GROUP BY p.pattern
