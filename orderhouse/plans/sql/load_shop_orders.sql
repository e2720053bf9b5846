SELECT DISTINCT * FROM (
  SELECT 'primary_key' AS rule, 'orders' AS table_name, order_id AS row_key,
         'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value
  FROM shop_orders WHERE order_id IN (SELECT order_id FROM shop_orders GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'check', 'orders', order_id, 'quantity', CAST(quantity AS VARCHAR) FROM shop_orders WHERE quantity <= 0
  UNION ALL
  SELECT 'foreign_key', 'orders', order_id, 'customer_id', CAST(customer_id AS VARCHAR) FROM shop_orders o
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
  UNION ALL
  SELECT 'foreign_key', 'orders', order_id, 'product_id', CAST(product_id AS VARCHAR) FROM shop_orders o
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id))
