WITH lines AS (SELECT DISTINCT * FROM shop_orders)
SELECT c.customer_id, c.name,
       COUNT(o.order_id)::BIGINT AS order_lines,
       COUNT(DISTINCT o.product_id)::BIGINT AS distinct_products,
       MIN(o.order_date) AS first_order_date,
       MAX(o.order_date) AS latest_order_date,
       CAST(COALESCE(SUM(p.price * o.quantity), 0) AS DECIMAL(38,2)) AS total_spend
FROM customers c
LEFT JOIN lines o ON o.customer_id = c.customer_id
LEFT JOIN products p ON p.product_id = o.product_id
GROUP BY c.customer_id, c.name
