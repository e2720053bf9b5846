WITH lines AS (SELECT DISTINCT * FROM shop_orders)
SELECT o.order_id, o.order_date, o.customer_id, c.name AS customer_name, c.email AS customer_email,
       o.product_id, p.name AS product_name, p.category, o.quantity, p.price,
       CAST(p.price * o.quantity AS DECIMAL(38,2)) AS line_value
FROM lines o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = o.product_id
