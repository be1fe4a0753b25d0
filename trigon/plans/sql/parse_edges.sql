-- The first two tokens of every edge_lines line with two or more tokens, as ids.
WITH tok AS (SELECT string_split_regex(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS t FROM edge_lines)
SELECT CAST(t[1] AS BIGINT) AS src, CAST(t[2] AS BIGINT) AS dst FROM tok WHERE len(t) >= 2
