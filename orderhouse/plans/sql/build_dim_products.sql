SELECT ROW_NUMBER() OVER (ORDER BY product_id)::BIGINT AS product_sk,
       CAST(product_id AS VARCHAR) AS product_id, name, category
FROM products
