WITH keys AS (
  SELECT 'dim_customers' AS t, 'customer_sk' AS c, customer_sk AS k FROM dim_customers
  UNION ALL SELECT 'dim_products', 'product_sk', product_sk FROM dim_products
  UNION ALL SELECT 'dim_date', 'date_sk', date_sk FROM dim_date
  UNION ALL SELECT 'fact_orders', 'order_id', order_id FROM fact_orders),
texts AS (
  SELECT 'dim_customers' AS t, customer_sk AS k, UNNEST([
           {'c': 'customer_id', 'v': customer_id, 'most': 50}, {'c': 'name', 'v': name, 'most': 100},
           {'c': 'email', 'v': email, 'most': 100}]) AS x FROM dim_customers
  UNION ALL
  SELECT 'dim_products', product_sk, UNNEST([
           {'c': 'product_id', 'v': product_id, 'most': 50}, {'c': 'name', 'v': name, 'most': 100},
           {'c': 'category', 'v': category, 'most': 100}]) FROM dim_products),
refs AS (
  SELECT order_id, 'order_date_sk' AS c, order_date_sk AS v FROM fact_orders
  WHERE order_date_sk NOT IN (SELECT date_sk FROM dim_date WHERE date_sk IS NOT NULL)
  UNION ALL SELECT order_id, 'customer_sk', customer_sk FROM fact_orders
  WHERE customer_sk NOT IN (SELECT customer_sk FROM dim_customers WHERE customer_sk IS NOT NULL)
  UNION ALL SELECT order_id, 'product_sk', product_sk FROM fact_orders
  WHERE product_sk NOT IN (SELECT product_sk FROM dim_products WHERE product_sk IS NOT NULL))
SELECT 'primary_key' AS rule, t AS table_name, CAST(k AS BIGINT) AS row_key, c AS column_name, CAST(k AS VARCHAR) AS value
FROM keys WHERE k IS NOT NULL GROUP BY t, c, k HAVING COUNT(*) > 1
UNION SELECT 'not_null', t, k, c, NULL FROM keys WHERE k IS NULL
UNION SELECT 'not_null', t, k, x.c, NULL FROM texts WHERE x.v IS NULL AND x.c IN ('customer_id', 'product_id')
UNION SELECT 'not_null', 'dim_customers', customer_sk, 'effective_date', NULL FROM dim_customers WHERE effective_date IS NULL
UNION SELECT 'too_long', t, k, x.c, x.v FROM texts WHERE length(x.v) > x.most
UNION SELECT 'check', 'dim_customers', customer_sk, 'is_active', is_active FROM dim_customers WHERE is_active NOT IN ('Y', 'N')
UNION SELECT 'foreign_key', 'fact_orders', order_id, c, CAST(v AS VARCHAR) FROM refs
UNION SELECT 'overflow', 'fact_orders', order_id, 'total_amount', CAST(quantity * price AS VARCHAR) FROM fact_orders
      WHERE abs(quantity * price) >= 10000000000
