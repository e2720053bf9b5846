WITH bought AS (SELECT DISTINCT customer_id, product_id FROM shop_orders
                WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
     sold AS (SELECT product_id, COUNT(*) AS customers FROM bought GROUP BY product_id),
     pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS customers_both
               FROM bought x JOIN bought y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
               GROUP BY ALL HAVING COUNT(*) >= 20)
SELECT product_a, product_b, customers_both, a.customers AS customers_a, b.customers AS customers_b,
       customers_both * (SELECT COUNT(DISTINCT customer_id) FROM bought) / (a.customers * b.customers)::DOUBLE AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
