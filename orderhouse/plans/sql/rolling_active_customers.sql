WITH active AS (
  SELECT DISTINCT order_date::DATE AS day, customer_id FROM shop_orders
  WHERE order_date IS NOT NULL AND customer_id IS NOT NULL),
days AS (
  SELECT UNNEST(generate_series(MIN(day)::TIMESTAMP, MAX(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS activity_date FROM active)
SELECT d.activity_date,
       COUNT(DISTINCT CASE WHEN a.day = d.activity_date THEN a.customer_id END) AS active_1,
       COUNT(DISTINCT CASE WHEN a.day > d.activity_date - 7 THEN a.customer_id END) AS active_7,
       COUNT(DISTINCT a.customer_id) AS active_30
FROM days d LEFT JOIN active a ON a.day BETWEEN d.activity_date - 29 AND d.activity_date
GROUP BY d.activity_date
