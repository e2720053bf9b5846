SELECT order_id, 'order_date_sk' AS column_name, order_date_sk::BIGINT AS value FROM fact_orders
WHERE order_date_sk IS NOT NULL AND order_date_sk NOT IN (SELECT date_sk FROM dim_date)
UNION ALL
SELECT order_id, 'customer_sk', customer_sk FROM fact_orders
WHERE customer_sk IS NOT NULL AND customer_sk NOT IN (SELECT customer_sk FROM dim_customers)
UNION ALL
SELECT order_id, 'product_sk', product_sk FROM fact_orders
WHERE product_sk IS NOT NULL AND product_sk NOT IN (SELECT product_sk FROM dim_products)
