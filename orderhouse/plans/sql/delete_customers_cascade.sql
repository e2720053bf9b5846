SELECT o.* FROM shop_orders o
WHERE o.customer_id IS NULL
   OR o.customer_id NOT IN (SELECT customer_id FROM customers
                            WHERE created_at < TIMESTAMP '2016-07-01 00:00:00')
