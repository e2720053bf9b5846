WITH lines AS (SELECT DISTINCT * FROM shop_orders)
SELECT o.customer_id, p.category, COUNT(*)::BIGINT AS order_lines,
       CAST(SUM(p.price * o.quantity) AS DECIMAL(38,2)) AS spend
FROM lines o
JOIN products p ON p.product_id = o.product_id
JOIN customers c ON c.customer_id = o.customer_id
GROUP BY o.customer_id, p.category
