SELECT ROW_NUMBER() OVER (ORDER BY customer_id)::BIGINT AS customer_sk,
       CAST(customer_id AS VARCHAR) AS customer_id, name, email,
       DATE '2016-01-01' AS effective_date, CAST(NULL AS DATE) AS end_date, 'Y' AS is_active
FROM customers
