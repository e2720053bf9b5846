WITH open_v AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, customer_sk DESC) AS rn
    FROM dim_customers WHERE is_active = 'Y') WHERE rn = 1),
src AS (SELECT customer_id AS num_id, CAST(customer_id AS VARCHAR) AS customer_id, name, email FROM customers),
changed AS (
  SELECT s.*, o.customer_sk AS open_sk FROM src s LEFT JOIN open_v o ON o.customer_id = s.customer_id
  WHERE o.customer_sk IS NULL
     OR (o.effective_date < DATE '2025-01-01'
         AND (s.name IS DISTINCT FROM o.name OR s.email IS DISTINCT FROM o.email))),
maxsk AS (SELECT MAX(customer_sk) AS m FROM dim_customers)
SELECT d.customer_sk, d.customer_id, d.name, d.email, d.effective_date,
       CASE WHEN c.open_sk IS NOT NULL THEN DATE '2025-01-01' ELSE d.end_date END AS end_date,
       CASE WHEN c.open_sk IS NOT NULL THEN 'N' ELSE d.is_active END AS is_active
FROM dim_customers d LEFT JOIN changed c ON c.open_sk = d.customer_sk
UNION ALL
SELECT (SELECT m FROM maxsk) + ROW_NUMBER() OVER (ORDER BY num_id), customer_id, name, email,
       DATE '2025-01-01', CAST(NULL AS DATE), 'Y'
FROM changed
