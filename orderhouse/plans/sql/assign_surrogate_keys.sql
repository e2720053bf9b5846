WITH req AS (SELECT DISTINCT request_id, received_at FROM order_requests)
SELECT request_id, ROW_NUMBER() OVER (ORDER BY received_at, request_id)::BIGINT AS surrogate_key
FROM req
