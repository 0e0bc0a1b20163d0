-- Rows per level (null included) of every categorical deal attribute.
WITH long AS (
    SELECT n.col, n.level
    FROM opportunities o,
         LATERAL (VALUES ('status', o.status), ('primary_competitor', o.primary_competitor),
                         ('deal_type', o.deal_type), ('product_line_name', o.product_line_name),
                         ('service_line', o.service_line), ('business_group', o.business_group),
                         ('industry_segment', o.industry_segment), ('industry_vertical', o.industry_vertical)) AS n(col, level)
)
SELECT col AS "column", level, CAST(count(*) AS BIGINT) AS count FROM long GROUP BY col, level
