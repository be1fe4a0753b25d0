-- Edges and triangles of the follows that arrived before 2026-06-01 UTC, and of all follows.
WITH r AS (
  SELECT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v,
         ingested_at < TIMESTAMPTZ '2026-06-01 00:00:00+00' AS early
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
b AS (SELECT DISTINCT u, v FROM r WHERE early),
e AS (SELECT DISTINCT u, v FROM r)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM b) AS n_edges_before,
  (SELECT CAST(count(*) AS BIGINT) FROM b x JOIN b y ON x.u = y.u AND x.v < y.v JOIN b z ON z.u = x.v AND z.v = y.v) AS n_triangles_before,
  (SELECT CAST(count(*) AS BIGINT) FROM e) AS n_edges_after,
  (SELECT CAST(count(*) AS BIGINT) FROM e x JOIN e y ON x.u = y.u AND x.v < y.v JOIN e z ON z.u = x.v AND z.v = y.v) AS n_triangles_after
