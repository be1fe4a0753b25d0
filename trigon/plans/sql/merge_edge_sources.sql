-- Distinct edges of the follow log and of the crawled files, with the number of crawl folders that have each.
WITH tok AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, string_split_regex(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS t FROM edge_lines),
p AS (SELECT folder, CAST(t[1] AS BIGINT) AS s, CAST(t[2] AS BIGINT) AS d FROM tok WHERE len(t) >= 2),
c AS (SELECT least(s, d) AS u, greatest(s, d) AS v, count(DISTINCT folder) AS n FROM p WHERE s <> d GROUP BY 1, 2),
e AS (
  SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
)
SELECT coalesce(e.u, c.u) AS u, coalesce(e.v, c.v) AS v, e.u IS NOT NULL AS in_follows, CAST(coalesce(n, 0) AS BIGINT) AS n_folders
FROM e FULL JOIN c ON e.u = c.u AND e.v = c.v
