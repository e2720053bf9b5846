WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM shop_orders
                WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY 1)
SELECT CAST(cohort_month AS TIMESTAMP) AS cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       COUNT(*) AS active_customers
FROM active JOIN first USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
