WITH delivered AS (
    SELECT DISTINCT order_id,
        date_sub('day', order_estimated_delivery_date, order_delivered_customer_date)::INTEGER
            AS delay_days
    FROM market_orders
    WHERE order_status = 'delivered' AND delay_days IS NOT NULL
)
SELECT delay_days,
    count(DISTINCT order_id) AS orders,
    count(review_score) AS scored_reviews,
    avg(review_score) AS avg_review_score,
    100 * avg((review_score <= 3)::INTEGER) AS low_score_pct
FROM delivered LEFT JOIN order_reviews USING (order_id)
GROUP BY ALL
