WITH gone AS (SELECT * FROM customers WHERE created_at < TIMESTAMP '2016-07-01'),
versions AS (SELECT * FROM dim_customers WHERE customer_id IN (SELECT customer_id::VARCHAR FROM gone)),
changes AS (SELECT * FROM customer_updates WHERE customer_id IN (SELECT customer_id::VARCHAR FROM gone)),
addresses AS (
  SELECT lower(trim(email)) AS email FROM (
    SELECT email FROM gone UNION ALL SELECT email FROM versions UNION ALL SELECT email FROM changes)
  WHERE email IS NOT NULL
  EXCEPT SELECT lower(trim(email)) FROM customers WHERE created_at IS NULL OR created_at >= TIMESTAMP '2016-07-01')
SELECT 'customers' AS table_name, customer_id AS row_key FROM gone
UNION SELECT 'shop_orders', order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM gone)
UNION SELECT 'dim_customers', customer_sk FROM versions
UNION SELECT 'customer_updates', update_id FROM changes
UNION SELECT 'fact_orders', order_id FROM fact_orders WHERE customer_sk IN (SELECT customer_sk FROM versions)
UNION SELECT 'order_requests', request_id FROM order_requests
      WHERE lower(trim(customer_email)) IN (SELECT email FROM addresses)
