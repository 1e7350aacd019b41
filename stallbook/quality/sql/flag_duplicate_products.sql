SELECT *, row_number() OVER (PARTITION BY product_id) > 1 AS is_duplicate FROM products
