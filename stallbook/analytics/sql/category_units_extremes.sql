WITH catalog AS (
    SELECT product_id, product_category_name, product_category_name_english AS product_category
    FROM products LEFT JOIN category_translation USING (product_category_name)
),
sales AS (
    SELECT product_category,
        count(*) AS units_sold,
        (round(10000 * units_sold / (SELECT count(*) FROM order_items)) / 100)::DECIMAL(12, 2)
            AS pct_of_total
    FROM order_items JOIN catalog USING (product_id)
    GROUP BY product_category
)
SELECT 'top' AS side,
    row_number() OVER (ORDER BY units_sold DESC, product_category)::INTEGER AS position, *
FROM sales QUALIFY position <= 10
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY units_sold, product_category)::INTEGER AS position, *
FROM sales QUALIFY position <= 10
