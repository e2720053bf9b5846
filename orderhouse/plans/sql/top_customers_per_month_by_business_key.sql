WITH spend AS (
  SELECT d.year, d.month, c.customer_id, CAST(SUM(f.quantity * f.price) AS DECIMAL(38,2)) AS total_spend
  FROM fact_orders f
  JOIN dim_date d ON d.date_sk = f.order_date_sk
  JOIN dim_customers c ON c.customer_sk = f.customer_sk
  GROUP BY d.year, d.month, c.customer_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month
                               ORDER BY total_spend DESC NULLS FIRST, customer_id COLLATE "C") AS rn
  FROM spend)
SELECT year, month, customer_id, total_spend FROM ranked WHERE rn <= 2
