SELECT customer_sk, customer_id, name, email, effective_date, end_date, is_active
FROM dim_customers WHERE customer_id = '1'
ORDER BY effective_date, customer_sk
