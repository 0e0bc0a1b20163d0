-- Alias map: for each non-null alias the canonical id of its latest line.
SELECT CAST(alias_id AS BIGINT) AS alias_id, CAST(arg_max(canonical_id, seq) AS BIGINT) AS canonical_id
FROM artist_aliases
WHERE alias_id IS NOT NULL
GROUP BY alias_id
