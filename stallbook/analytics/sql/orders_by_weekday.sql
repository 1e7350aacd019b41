SELECT dayname(order_purchase_timestamp) AS day_of_week,
    count(*) AS orders_count,
    (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(12, 2) AS pct_of_total
FROM (SELECT DISTINCT * FROM market_orders)
GROUP BY day_of_week
ORDER BY min(dayofweek(order_purchase_timestamp))
