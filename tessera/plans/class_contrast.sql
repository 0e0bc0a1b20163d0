-- Data lines of the comparison files: 12 comma-separated fields, headers (containing id_1)
-- and malformed lines skipped, '?' scores missing.
WITH split_lines AS (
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
), positions AS (
    SELECT is_match, CAST(p - 1 AS INTEGER) AS position, scores[p] AS v
    FROM pairs, range(1, 10) AS t(p)
)
SELECT position, CAST(count(*) - count(v) AS BIGINT) AS missing_total,
       avg(CASE WHEN is_match THEN v END) - avg(CASE WHEN NOT is_match THEN v END) AS mean_diff
FROM positions
GROUP BY position
