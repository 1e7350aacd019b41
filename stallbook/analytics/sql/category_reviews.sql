WITH catalog AS (
    SELECT product_id, product_category_name, product_category_name_english AS product_category
    FROM products LEFT JOIN category_translation USING (product_category_name)
)
SELECT product_category,
    count(DISTINCT review_id) AS review_count,
    (round(avg(100 * review_score::BIGINT)) / 100)::DECIMAL(12, 2) AS avg_review_score,
    min(review_score) AS min_score,
    max(review_score) AS max_score
FROM catalog JOIN order_items USING (product_id) JOIN order_reviews USING (order_id)
GROUP BY ALL
ORDER BY avg_review_score DESC NULLS FIRST, product_category
