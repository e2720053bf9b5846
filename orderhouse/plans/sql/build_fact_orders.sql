WITH lines AS (SELECT DISTINCT * FROM shop_orders),
dc AS (SELECT customer_id, ROW_NUMBER() OVER (ORDER BY customer_id)::BIGINT AS customer_sk FROM customers),
dp AS (SELECT product_id, price, ROW_NUMBER() OVER (ORDER BY product_id)::BIGINT AS product_sk FROM products)
SELECT o.order_id,
       CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS order_date_sk,
       dc.customer_sk, dp.product_sk, o.quantity, dp.price,
       CAST(o.quantity * dp.price AS DECIMAL(12,2)) AS total_amount
FROM lines o
LEFT JOIN dc ON dc.customer_id = o.customer_id
LEFT JOIN dp ON dp.product_id = o.product_id
