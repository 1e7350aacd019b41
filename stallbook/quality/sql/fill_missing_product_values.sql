WITH cells AS (
    FROM (SELECT DISTINCT * FROM products)
    UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(* EXCLUDE (product_id, product_category_name))))
),
filled AS (
    SELECT *, coalesce(
        value,
        CASE WHEN product_category_name IS NOT NULL
            THEN quantile_disc(value, 0.5) OVER (PARTITION BY figure, product_category_name) END,
        quantile_disc(value, 0.5) OVER (PARTITION BY figure)
    ) AS filled,
    list_position([
        'product_name_lenght', 'product_description_lenght', 'product_photos_qty',
        'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm'
    ], figure) AS place
    FROM cells
)
SELECT product_id, product_category_name,
    max(filled) FILTER (place = 1) AS product_name_lenght,
    max(filled) FILTER (place = 2) AS product_description_lenght,
    max(filled) FILTER (place = 3) AS product_photos_qty,
    max(filled) FILTER (place = 4) AS product_weight_g,
    max(filled) FILTER (place = 5) AS product_length_cm,
    max(filled) FILTER (place = 6) AS product_height_cm,
    max(filled) FILTER (place = 7) AS product_width_cm,
    coalesce(
        string_agg(figure, ',' ORDER BY place) FILTER (value IS NULL AND filled IS NOT NULL), ''
    ) AS filled_columns
FROM filled
GROUP BY ALL
