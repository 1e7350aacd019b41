SELECT DISTINCT review_id, order_id, review_score, seller_id
FROM order_reviews
LEFT JOIN (SELECT * FROM order_items WHERE seller_id IS NOT NULL) USING (order_id)
WHERE review_score <= 3
