WITH catalog AS (
    SELECT product_id, product_category_name, product_category_name_english AS product_category
    FROM products LEFT JOIN category_translation USING (product_category_name)
)
SELECT product_category,
    count(*) AS units_sold,
    sum(price)::DECIMAL(20, 2) AS product_revenue,
    sum(freight_value)::DECIMAL(20, 2) AS freight_revenue,
    (product_revenue + freight_revenue)::DECIMAL(20, 2) AS total_revenue
FROM order_items JOIN catalog USING (product_id)
GROUP BY product_category
ORDER BY total_revenue DESC NULLS FIRST, product_category
