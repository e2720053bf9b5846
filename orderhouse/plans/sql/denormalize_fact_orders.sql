SELECT f.order_id, d.full_date, d.year, d.month, d.day_of_week, f.customer_sk, c.customer_id,
       c.name, c.email, f.product_sk, p.product_id AS product_code, p.name AS product_name,
       p.category, f.quantity, f.price, CAST(f.quantity * f.price AS DECIMAL(38,2)) AS total_amount
FROM fact_orders f
LEFT JOIN dim_date d ON d.date_sk = f.order_date_sk
LEFT JOIN dim_customers c ON c.customer_sk = f.customer_sk
LEFT JOIN dim_products p ON p.product_sk = f.product_sk
