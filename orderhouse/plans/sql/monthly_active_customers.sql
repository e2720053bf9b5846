SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month_start,
       COUNT(DISTINCT customer_id)::BIGINT AS active_customers,
       COUNT(DISTINCT order_id)::BIGINT AS order_lines
FROM shop_orders
WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1
ORDER BY 1
