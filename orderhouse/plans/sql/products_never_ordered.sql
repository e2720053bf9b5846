SELECT p.product_id, p.name, p.category, p.price
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.product_id = p.product_id)
