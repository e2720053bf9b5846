WITH req AS (SELECT DISTINCT * FROM order_requests),
emails AS (SELECT email, COUNT(*) AS n, MIN(customer_id) AS id FROM customers WHERE email IS NOT NULL GROUP BY email),
names AS (SELECT name, COUNT(*) AS n, MIN(product_id) AS id FROM products WHERE name IS NOT NULL GROUP BY name),
accepted AS (
  SELECT r.request_id, e.id AS customer_id, m.id AS product_id, r.quantity, r.order_date, r.received_at
  FROM req r
  JOIN emails e ON e.email = r.customer_email AND e.n = 1
  JOIN names m ON m.name = r.product_name AND m.n = 1
  WHERE r.quantity IS NULL OR r.quantity > 0)
SELECT ROW_NUMBER() OVER (ORDER BY received_at, request_id)::BIGINT AS order_id,
       request_id, customer_id, product_id, quantity, order_date
FROM accepted
