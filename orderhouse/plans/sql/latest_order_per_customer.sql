SELECT c.customer_id, c.name, MAX(o.order_date) AS latest_order_date
FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name
ORDER BY latest_order_date DESC NULLS LAST, c.customer_id
