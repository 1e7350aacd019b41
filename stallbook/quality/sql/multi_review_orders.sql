SELECT *
FROM (SELECT order_id, count(*) AS review_count FROM order_reviews GROUP BY ALL)
WHERE review_count > 1
ORDER BY review_count DESC, order_id
LIMIT 20
