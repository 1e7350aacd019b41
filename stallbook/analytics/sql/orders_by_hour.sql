SELECT hour(order_purchase_timestamp)::INTEGER AS hour_of_day,
    count(*) AS orders_count,
    (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(12, 2) AS pct_of_total
FROM (SELECT DISTINCT * FROM market_orders)
GROUP BY hour_of_day
ORDER BY hour_of_day
