WITH facts AS (
  SELECT f.order_id, d.full_date, f.customer_sk, c.customer_id
  FROM fact_orders f
  JOIN dim_date d ON d.date_sk = f.order_date_sk
  JOIN dim_customers c ON c.customer_sk = f.customer_sk),
cands AS (
  SELECT fa.order_id, v.customer_sk AS v_sk,
         ROW_NUMBER() OVER (PARTITION BY fa.order_id
                            ORDER BY v.effective_date DESC, v.customer_sk DESC) AS rn
  FROM facts fa JOIN dim_customers v
    ON v.customer_id = fa.customer_id AND v.effective_date <= fa.full_date
   AND (v.end_date IS NULL OR fa.full_date < v.end_date))
SELECT fa.order_id, fa.full_date, fa.customer_sk, fa.customer_id, c.v_sk AS asof_customer_sk
FROM facts fa LEFT JOIN cands c ON c.order_id = fa.order_id AND c.rn = 1
