-- Data lines of the comparison files: 12 comma-separated fields, headers (containing id_1)
-- and malformed lines skipped, '?' scores missing. Pairs scoring 4 or more link their records.
WITH RECURSIVE split_lines AS (
    SELECT block, line_no, line, string_split(line, ',') AS f
    FROM comparison_lines
    WHERE NOT contains(line, 'id_1')
), pairs AS (
    SELECT block, line_no,
           CAST(f[1] AS INTEGER) AS id_1,
           CAST(f[2] AS INTEGER) AS id_2,
           list_transform(f[3:11], lambda x: CASE WHEN x = '?' THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS scores,
           lower(f[12]) = 'true' AS is_match
    FROM split_lines
    WHERE len(f) = 12
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
      AND len(list_filter(f[3:11], lambda x: x = '?' OR (regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                    AND TRY_CAST(x AS DOUBLE) IS NOT NULL))) = 9
      AND lower(f[12]) IN ('true', 'false')
), scored AS (
    SELECT block, line_no, id_1, id_2, is_match,
           coalesce(scores[3], 0) + coalesce(scores[6], 0) + coalesce(scores[7], 0)
           + coalesce(scores[8], 0) + coalesce(scores[9], 0) AS score
    FROM pairs
), records AS (
    SELECT id_1 AS id FROM scored UNION SELECT id_2 FROM scored
), links AS (
    SELECT id_1 AS a, id_2 AS b FROM scored WHERE score >= 4.0
    UNION
    SELECT id_2, id_1 FROM scored WHERE score >= 4.0
), reached(a, b) AS (
    SELECT id, id FROM records
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), named AS (
    SELECT a AS record_id, min(b) AS entity_id FROM reached GROUP BY a
)
SELECT record_id, entity_id, count(*) OVER (PARTITION BY entity_id) AS entity_size FROM named
