SELECT p.product_id, p.name, COUNT(DISTINCT o.order_id)::BIGINT AS order_lines
FROM products p JOIN shop_orders o ON o.product_id = p.product_id
WHERE p.category = 'Garden'
GROUP BY p.product_id, p.name
