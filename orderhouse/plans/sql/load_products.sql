SELECT 'primary_key' AS rule, 'products' AS table_name, product_id AS row_key,
       'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value
FROM products WHERE product_id IN (SELECT product_id FROM products GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT 'not_null', 'products', product_id, 'product_id', NULL FROM products WHERE product_id IS NULL
UNION ALL
SELECT 'not_null', 'products', product_id, 'name', NULL FROM products WHERE name IS NULL
UNION ALL
SELECT 'check', 'products', product_id, 'price', CAST(price AS VARCHAR) FROM products WHERE price <= 0
UNION ALL
SELECT 'too_long', 'products', product_id, 'name', name FROM products WHERE length(name) > 100
UNION ALL
SELECT 'too_long', 'products', product_id, 'category', category FROM products WHERE length(category) > 100
