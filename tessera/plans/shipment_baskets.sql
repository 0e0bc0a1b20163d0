-- One basket per order: distinct models sorted, null and N/V removed first.
SELECT sales_order_id, list_sort(list(DISTINCT product_model)) AS items,
       CAST(count(DISTINCT product_model) AS INTEGER) AS n_items
FROM shipments
WHERE product_model IS NOT NULL AND product_model <> 'N/V'
GROUP BY sales_order_id
