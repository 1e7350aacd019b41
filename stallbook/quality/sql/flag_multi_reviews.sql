SELECT review_id, order_id, review_score, count(*) OVER (PARTITION BY order_id) > 1 AS is_duplicate
FROM order_reviews
