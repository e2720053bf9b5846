SELECT d.year, d.month, p.category, CAST(SUM(f.quantity * f.price) AS DECIMAL(38,2)) AS total_revenue
FROM fact_orders f
JOIN dim_date d ON d.date_sk = f.order_date_sk
JOIN dim_products p ON p.product_sk = f.product_sk
GROUP BY d.year, d.month, p.category
