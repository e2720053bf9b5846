WITH lines AS (SELECT DISTINCT * FROM shop_orders),
totals AS (SELECT product_id, SUM(quantity)::BIGINT AS total_qty FROM lines GROUP BY product_id)
SELECT p.product_id, p.name, t.total_qty
FROM products p JOIN totals t ON t.product_id = p.product_id
ORDER BY t.total_qty DESC NULLS FIRST, p.product_id
LIMIT 3
