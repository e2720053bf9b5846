WITH new_customers AS (SELECT * FROM customers WHERE created_at >= TIMESTAMP '2024-01-01'),
new_orders AS (SELECT * FROM shop_orders WHERE order_date >= TIMESTAMP '2024-01-01')
SELECT 'primary_key' AS rule, 'customers' AS table_name, customer_id AS row_key, 'customer_id' AS column_name,
       CAST(customer_id AS VARCHAR) AS value
FROM new_customers WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING COUNT(*) > 1)
UNION SELECT 'not_null', 'customers', customer_id, 'customer_id', NULL FROM new_customers WHERE customer_id IS NULL
UNION SELECT 'not_null', 'customers', customer_id, 'email', NULL FROM new_customers WHERE email IS NULL
UNION SELECT 'unique', 'customers', customer_id, 'email', email FROM new_customers
      WHERE email IN (SELECT email FROM customers GROUP BY 1 HAVING COUNT(*) > 1)
UNION SELECT 'too_long', 'customers', customer_id, 'name', name FROM new_customers WHERE length(name) > 100
UNION SELECT 'too_long', 'customers', customer_id, 'email', email FROM new_customers WHERE length(email) > 100
UNION SELECT 'primary_key', 'orders', order_id, 'order_id', CAST(order_id AS VARCHAR) FROM new_orders
      WHERE order_id IN (SELECT order_id FROM shop_orders GROUP BY 1 HAVING COUNT(*) > 1)
UNION SELECT 'check', 'orders', order_id, 'quantity', CAST(quantity AS VARCHAR) FROM new_orders WHERE quantity <= 0
UNION SELECT 'foreign_key', 'orders', order_id, 'customer_id', CAST(o.customer_id AS VARCHAR) FROM new_orders o
      ANTI JOIN customers c ON o.customer_id = c.customer_id WHERE o.customer_id IS NOT NULL
UNION SELECT 'foreign_key', 'orders', order_id, 'product_id', CAST(o.product_id AS VARCHAR) FROM new_orders o
      ANTI JOIN products p ON o.product_id = p.product_id WHERE o.product_id IS NOT NULL
