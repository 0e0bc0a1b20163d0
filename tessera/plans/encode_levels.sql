-- Each categorical deal attribute as its 1-based rank among the distinct non-null values.
SELECT o.opp_id,
       CAST(CASE WHEN o.status IS NOT NULL THEN (SELECT count(DISTINCT d.status) FROM opportunities d WHERE d.status <= o.status) END AS INTEGER) AS status,
       CAST(CASE WHEN o.primary_competitor IS NOT NULL THEN (SELECT count(DISTINCT d.primary_competitor) FROM opportunities d WHERE d.primary_competitor <= o.primary_competitor) END AS INTEGER) AS primary_competitor,
       CAST(CASE WHEN o.deal_type IS NOT NULL THEN (SELECT count(DISTINCT d.deal_type) FROM opportunities d WHERE d.deal_type <= o.deal_type) END AS INTEGER) AS deal_type,
       CAST(CASE WHEN o.product_line_name IS NOT NULL THEN (SELECT count(DISTINCT d.product_line_name) FROM opportunities d WHERE d.product_line_name <= o.product_line_name) END AS INTEGER) AS product_line_name,
       CAST(CASE WHEN o.service_line IS NOT NULL THEN (SELECT count(DISTINCT d.service_line) FROM opportunities d WHERE d.service_line <= o.service_line) END AS INTEGER) AS service_line,
       CAST(CASE WHEN o.business_group IS NOT NULL THEN (SELECT count(DISTINCT d.business_group) FROM opportunities d WHERE d.business_group <= o.business_group) END AS INTEGER) AS business_group,
       CAST(CASE WHEN o.industry_segment IS NOT NULL THEN (SELECT count(DISTINCT d.industry_segment) FROM opportunities d WHERE d.industry_segment <= o.industry_segment) END AS INTEGER) AS industry_segment
FROM opportunities o
