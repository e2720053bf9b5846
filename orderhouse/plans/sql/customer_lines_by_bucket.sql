SELECT * FROM shop_orders WHERE customer_id = 1
