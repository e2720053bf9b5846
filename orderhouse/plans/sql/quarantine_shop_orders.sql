WITH lines AS (SELECT DISTINCT * FROM shop_orders),
flagged AS (
  SELECT o.*,
         list_filter([
           CASE WHEN o.customer_id IS NOT NULL AND c.customer_id IS NULL THEN 'unknown_customer' END,
           CASE WHEN o.product_id IS NOT NULL AND p.product_id IS NULL THEN 'unknown_product' END,
           CASE WHEN o.quantity <= 0 THEN 'bad_quantity' END], lambda x: x IS NOT NULL) AS reasons
  FROM lines o
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN products p ON p.product_id = o.product_id)
SELECT order_id, customer_id, product_id, quantity, order_date, reasons, len(reasons) = 0 AS is_clean
FROM flagged
