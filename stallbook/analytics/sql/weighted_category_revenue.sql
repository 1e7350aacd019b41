WITH sales AS (
    SELECT product_category_name_english AS product_category,
        coalesce(sum(price + freight_value * order_item_id), 0)::DECIMAL(20, 2) AS total_order_value
    FROM order_items
    JOIN products USING (product_id)
    JOIN category_translation USING (product_category_name)
    GROUP BY ALL
)
SELECT 'top' AS side,
    row_number() OVER (ORDER BY total_order_value DESC, product_category)::INTEGER AS position, *
FROM sales QUALIFY position <= 10
UNION ALL
SELECT 'bottom',
    row_number() OVER (ORDER BY total_order_value, product_category)::INTEGER AS position, *
FROM sales QUALIFY position <= 10
