WITH line AS (
  SELECT DISTINCT o.order_id, strftime(o.order_date, '%Y%m%d') AS order_date, o.quantity::VARCHAR AS quantity,
         (SELECT MAX(customer_id) FROM dim_customers d WHERE d.customer_id = o.customer_id::VARCHAR) AS customer,
         (SELECT MAX(product_id) FROM dim_products d WHERE d.product_id = o.product_id::VARCHAR) AS product
  FROM shop_orders o),
fact AS (
  SELECT f.order_id, f.order_date_sk::VARCHAR AS order_date, f.quantity::VARCHAR AS quantity,
         c.customer_id AS customer, p.product_id AS product
  FROM fact_orders f LEFT JOIN dim_customers c USING (customer_sk) LEFT JOIN dim_products p USING (product_sk)),
pair AS (SELECT l.order_id, l.order_date AS d1, f.order_date AS d2, l.customer AS c1, f.customer AS c2,
                l.product AS p1, f.product AS p2, l.quantity AS q1, f.quantity AS q2
         FROM line l JOIN fact f USING (order_id))
SELECT order_id, 'missing_fact' AS difference, NULL::VARCHAR AS shop_value, NULL::VARCHAR AS fact_value
FROM line WHERE order_id NOT IN (SELECT order_id FROM fact)
UNION ALL SELECT order_id, 'surplus_fact', NULL, NULL FROM fact WHERE order_id NOT IN (SELECT order_id FROM line)
UNION ALL SELECT order_id, 'order_date', d1, d2 FROM pair WHERE d1 IS DISTINCT FROM d2
UNION ALL SELECT order_id, 'customer', c1, c2 FROM pair WHERE c1 IS DISTINCT FROM c2
UNION ALL SELECT order_id, 'product', p1, p2 FROM pair WHERE p1 IS DISTINCT FROM p2
UNION ALL SELECT order_id, 'quantity', q1, q2 FROM pair WHERE q1 IS DISTINCT FROM q2
