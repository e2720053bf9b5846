WITH src AS (SELECT product_id AS num_id, CAST(product_id AS VARCHAR) AS key, name, category FROM products),
maxsk AS (SELECT MAX(product_sk) AS m FROM dim_products)
SELECT d.product_sk, d.product_id,
       CASE WHEN s.key IS NOT NULL THEN s.name ELSE d.name END AS name,
       CASE WHEN s.key IS NOT NULL THEN s.category ELSE d.category END AS category
FROM dim_products d LEFT JOIN src s ON s.key = d.product_id
UNION ALL
SELECT (SELECT m FROM maxsk) + ROW_NUMBER() OVER (ORDER BY num_id), key, name, category
FROM src WHERE key NOT IN (SELECT product_id FROM dim_products)
