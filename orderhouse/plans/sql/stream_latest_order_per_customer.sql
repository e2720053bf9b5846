SELECT customer_id, MAX(order_date) AS latest_order_date, COUNT(DISTINCT order_id)::BIGINT AS order_lines
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
