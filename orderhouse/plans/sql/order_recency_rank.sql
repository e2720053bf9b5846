WITH lines AS (SELECT DISTINCT * FROM shop_orders)
SELECT c.customer_id, c.name, o.order_id, o.order_date,
       ROW_NUMBER() OVER (PARTITION BY c.customer_id
                          ORDER BY o.order_date DESC NULLS FIRST, o.order_id DESC)::BIGINT AS recency_rank
FROM lines o JOIN customers c ON c.customer_id = o.customer_id
ORDER BY c.customer_id, recency_rank
