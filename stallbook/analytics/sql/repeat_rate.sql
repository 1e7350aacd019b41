WITH purchases AS (
    SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp AS bought
    FROM market_orders JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
)
SELECT count(*) AS buyers,
    count(*) FILTER (orders = 1) AS one_time_buyers,
    count(*) FILTER (orders > 1) AS repeat_buyers,
    100 * one_time_buyers / nullif(buyers, 0) AS one_time_pct,
    100 * repeat_buyers / nullif(buyers, 0) AS repeat_pct
FROM (SELECT count(*) AS orders FROM purchases GROUP BY person)
