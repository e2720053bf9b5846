WITH req AS (SELECT DISTINCT * FROM order_requests),
emails AS (SELECT email, COUNT(*) AS n, MIN(customer_id) AS id FROM customers WHERE email IS NOT NULL GROUP BY email),
names AS (SELECT name, COUNT(*) AS n, MIN(product_id) AS id FROM products WHERE name IS NOT NULL GROUP BY name)
SELECT r.request_id,
       CASE WHEN e.n = 1 THEN e.id END AS customer_id,
       COALESCE(e.n, 0)::BIGINT AS customer_matches,
       CASE WHEN m.n = 1 THEN m.id END AS product_id,
       COALESCE(m.n, 0)::BIGINT AS product_matches
FROM req r
LEFT JOIN emails e ON e.email = r.customer_email
LEFT JOIN names m ON m.name = r.product_name
