-- Plays with alias artist ids replaced by their canonical id (one hop); collisions kept.
WITH amap AS (
    SELECT alias_id, arg_max(canonical_id, seq) AS canonical_id
    FROM artist_aliases
    WHERE alias_id IS NOT NULL
    GROUP BY alias_id
)
SELECT CAST(p.user_id AS BIGINT) AS user_id,
       CAST(coalesce(a.canonical_id, p.artist_id) AS BIGINT) AS artist_id,
       CAST(p.play_count AS INTEGER) AS play_count
FROM plays p LEFT JOIN amap a ON p.artist_id = a.alias_id
