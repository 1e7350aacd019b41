SELECT review_score AS score,
    count(*) AS count,
    (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(12, 2) AS pct
FROM order_reviews
GROUP BY score
ORDER BY score DESC NULLS FIRST
