WITH catalog AS (
    SELECT product_id, product_category_name, product_category_name_english AS product_category
    FROM products LEFT JOIN category_translation USING (product_category_name)
),
sold AS (SELECT * FROM order_items JOIN catalog USING (product_id)),
bars (chart, label, value) AS (
    SELECT 'units_by_source_category', product_category_name, count(*) FROM sold GROUP BY 2
    UNION ALL
    SELECT 'units_by_category', product_category, count(*) FROM sold GROUP BY 2
    UNION ALL
    SELECT 'mean_score_by_category', product_category, avg(review_score)
    FROM sold LEFT JOIN order_reviews USING (order_id) GROUP BY 2
)
SELECT chart, side,
    row_number() OVER (PARTITION BY chart, side ORDER BY if(side = 'top', -value, value), label)
        ::INTEGER AS position,
    label, value
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM bars WHERE label IS NOT NULL)
QUALIFY position <= 10
