WITH lines AS (SELECT DISTINCT * FROM shop_orders)
SELECT p.product_id, p.name, p.category,
       COUNT(o.order_id)::BIGINT AS order_lines,
       COALESCE(SUM(o.quantity), 0)::BIGINT AS units,
       CAST(COALESCE(SUM(p.price * o.quantity), 0) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT o.customer_id)::BIGINT AS buyers
FROM products p LEFT JOIN lines o ON o.product_id = p.product_id
GROUP BY p.product_id, p.name, p.category
