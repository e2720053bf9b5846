WITH req AS (SELECT DISTINCT * FROM order_requests WHERE order_date IS NOT NULL)
SELECT CAST(order_date AS DATE) AS order_day,
       SUM(CASE WHEN received_at > order_date + INTERVAL 2 DAY THEN 0 ELSE 1 END)::BIGINT AS on_time,
       SUM(CASE WHEN received_at > order_date + INTERVAL 2 DAY THEN 1 ELSE 0 END)::BIGINT AS late
FROM req GROUP BY 1
