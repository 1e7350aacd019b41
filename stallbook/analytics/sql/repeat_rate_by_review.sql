WITH purchases AS (
    SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp AS bought
    FROM market_orders JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
),
persons AS (
    SELECT first(order_id ORDER BY bought, order_id) AS order_id, count(*) AS orders
    FROM purchases
    GROUP BY person
),
scores AS (SELECT order_id, min(review_score) AS score FROM order_reviews GROUP BY ALL)
SELECT CASE WHEN score >= 5 THEN '5' WHEN score = 4 THEN '4' ELSE '3 or less' END AS score_band,
    count(*) AS buyers,
    count(*) FILTER (orders > 1) AS repeat_buyers,
    100 * repeat_buyers / buyers AS repeat_pct
FROM persons JOIN scores USING (order_id)
WHERE score IS NOT NULL
GROUP BY score_band
