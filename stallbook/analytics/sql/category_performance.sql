WITH catalog AS (
    SELECT product_id, product_category_name, product_category_name_english AS product_category
    FROM products LEFT JOIN category_translation USING (product_category_name)
)
SELECT product_category AS product_category_name_english,
    count(DISTINCT order_id) AS orders_containing_category,
    count(*) AS units_sold,
    sum(price)::DECIMAL(20, 2) AS product_revenue,
    (round(100 * sum(price) / count(price)) / 100)::DECIMAL(12, 2) AS avg_price,
    (round(100 * coalesce(sum(review_score), 0) / count(*)) / 100)::DECIMAL(12, 2) AS avg_review_score,
    count(DISTINCT review_id) AS total_reviews
FROM catalog JOIN order_items USING (product_id) LEFT JOIN order_reviews USING (order_id)
GROUP BY ALL
ORDER BY product_revenue DESC NULLS FIRST, product_category_name_english
