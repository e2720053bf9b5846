WITH valid AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                               ORDER BY effective_date DESC, customer_sk DESC) AS rn
  FROM dim_customers
  WHERE effective_date <= DATE '2023-01-01' AND (end_date IS NULL OR DATE '2023-01-01' < end_date))
SELECT customer_id, customer_sk, name, email, effective_date FROM valid WHERE rn = 1
