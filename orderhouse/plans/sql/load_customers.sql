SELECT 'primary_key' AS rule, 'customers' AS table_name, customer_id AS row_key,
       'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value
FROM customers WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT 'not_null', 'customers', customer_id, 'customer_id', NULL FROM customers WHERE customer_id IS NULL
UNION ALL
SELECT 'not_null', 'customers', customer_id, 'email', NULL FROM customers WHERE email IS NULL
UNION ALL
SELECT 'unique', 'customers', customer_id, 'email', email FROM customers
WHERE email IN (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT 'too_long', 'customers', customer_id, 'name', name FROM customers WHERE length(name) > 100
UNION ALL
SELECT 'too_long', 'customers', customer_id, 'email', email FROM customers WHERE length(email) > 100
