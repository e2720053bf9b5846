WITH f AS (
  SELECT d.year, d.month, p.category, c.customer_id, f.quantity, f.quantity * f.price AS amount,
         d.date_sk IS NOT NULL AS dated, p.product_sk IS NOT NULL AS known
  FROM fact_orders f
  LEFT JOIN dim_date d ON d.date_sk = f.order_date_sk
  LEFT JOIN dim_products p USING (product_sk)
  LEFT JOIN dim_customers c USING (customer_sk)),
leveled AS (
  SELECT 'total' AS level, NULL AS y, NULL AS m, NULL AS cat, * FROM f
  UNION ALL SELECT 'year', year, NULL, NULL, * FROM f WHERE dated
  UNION ALL SELECT 'month', year, month, NULL, * FROM f WHERE dated
  UNION ALL SELECT 'category', NULL, NULL, category, * FROM f WHERE known
  UNION ALL SELECT 'year_category', year, NULL, category, * FROM f WHERE dated AND known
  UNION ALL SELECT 'month_category', year, month, category, * FROM f WHERE dated AND known)
SELECT level, y AS year, m AS month, cat AS category, COUNT(*) AS facts, SUM(quantity)::BIGINT AS units,
       SUM(amount)::DECIMAL(38, 2) AS total_revenue, COUNT(DISTINCT customer_id) AS customers
FROM leveled GROUP BY level, y, m, cat
