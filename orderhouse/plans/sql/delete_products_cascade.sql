WITH gone AS (SELECT product_id FROM products WHERE category = 'Garden'),
     members AS (SELECT product_sk FROM dim_products WHERE product_id IN (SELECT product_id::VARCHAR FROM gone))
SELECT 'fact_orders' AS table_name, order_id AS row_key FROM fact_orders WHERE product_sk IN (FROM members)
UNION SELECT 'shop_orders', order_id FROM shop_orders WHERE product_id IN (FROM gone)
UNION SELECT 'dim_products', product_sk FROM members
UNION SELECT 'products', product_id FROM gone
