SELECT d.day_of_week, COUNT(*)::BIGINT AS facts,
       CAST(SUM(f.quantity * f.price) AS DECIMAL(38,2)) AS total_revenue
FROM fact_orders f JOIN dim_date d ON d.date_sk = f.order_date_sk
GROUP BY d.day_of_week
ORDER BY d.day_of_week
