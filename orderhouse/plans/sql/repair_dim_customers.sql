WITH chain AS (SELECT *, LEAD(effective_date) OVER w AS next_start, LEAD(1) OVER w IS NULL AS is_last FROM dim_customers
               WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, customer_sk))
SELECT customer_sk, customer_id, name, email, effective_date, LEAST(end_date, next_start) AS end_date,
       CASE WHEN is_last AND end_date IS NULL THEN 'Y' ELSE 'N' END AS is_active
FROM chain
