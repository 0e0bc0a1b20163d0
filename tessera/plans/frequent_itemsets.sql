-- Baskets: distinct models per order, null and N/V models removed first.
-- Item sets of 1 to 10 models in at least 0.5% of baskets, grown level by level.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT sales_order_id AS o, product_model AS m FROM shipments WHERE product_model IS NOT NULL AND product_model <> 'N/V'
), baskets AS (
    SELECT o, list(m) AS items FROM pairs GROUP BY o
), nb AS (
    SELECT count(*) AS b FROM baskets
), singles AS (
    SELECT m, count(*) AS freq FROM pairs GROUP BY m HAVING count(*) >= 0.005 * (SELECT b FROM nb)
), sets(items, freq) AS (
    SELECT [m], freq FROM singles
    UNION ALL
    SELECT items, freq FROM (
        SELECT c.items, (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, c.items)) AS freq
        FROM (SELECT list_append(s.items, x.m) AS items
              FROM sets s JOIN singles x ON x.m > s.items[len(s.items)]
              WHERE len(s.items) < 10) c
    ) WHERE freq >= 0.005 * (SELECT b FROM nb)
)
SELECT items, CAST(freq AS BIGINT) AS freq, freq / (SELECT b FROM nb) AS support FROM sets
