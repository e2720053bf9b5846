WITH latest AS (
  SELECT c.customer_id, c.name, c.email, MAX(o.order_date) AS latest_order_date
  FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
  GROUP BY c.customer_id, c.name, c.email)
SELECT customer_id, name, email, latest_order_date FROM latest
WHERE latest_order_date IS NULL
   OR latest_order_date < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 180 DAY
