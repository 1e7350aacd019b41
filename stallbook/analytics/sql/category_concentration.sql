WITH catalog AS (
    SELECT product_id, product_category_name, product_category_name_english AS product_category
    FROM products LEFT JOIN category_translation USING (product_category_name)
),
sales AS (
    SELECT product_category, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS revenue
    FROM order_items JOIN catalog USING (product_id)
    GROUP BY ALL
)
SELECT product_category,
    (row_number() OVER leaders)::INTEGER AS position,
    revenue::DECIMAL(20, 2) AS revenue,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS share_pct,
    100 * sum(revenue) OVER leaders / nullif(sum(revenue) OVER (), 0) AS cumulative_pct
FROM sales
WINDOW leaders AS (ORDER BY revenue DESC, product_category)
ORDER BY position
