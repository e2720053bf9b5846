SELECT 'bad_flag' AS rule, customer_sk, customer_id FROM dim_customers
WHERE is_active IS NOT NULL AND is_active NOT IN ('Y', 'N')
UNION ALL
SELECT 'multiple_active', customer_sk, customer_id FROM dim_customers d
WHERE is_active = 'Y'
  AND (SELECT COUNT(*) FROM dim_customers e WHERE e.customer_id = d.customer_id AND e.is_active = 'Y') > 1
UNION ALL
SELECT DISTINCT 'overlap', a.customer_sk, a.customer_id
FROM dim_customers a JOIN dim_customers b
  ON a.customer_id = b.customer_id AND a.customer_sk <> b.customer_sk
WHERE a.effective_date < COALESCE(b.end_date, DATE '9999-12-31')
  AND b.effective_date < COALESCE(a.end_date, DATE '9999-12-31')
  AND COALESCE(a.end_date, DATE '9999-12-31') > a.effective_date
  AND COALESCE(b.end_date, DATE '9999-12-31') > b.effective_date
UNION ALL
SELECT 'open_inactive', customer_sk, customer_id FROM dim_customers
WHERE end_date IS NULL AND is_active = 'N'
