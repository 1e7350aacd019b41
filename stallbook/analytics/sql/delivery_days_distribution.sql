WITH delivered AS (SELECT DISTINCT * FROM market_orders WHERE order_status = 'delivered')
SELECT date_sub('day', order_purchase_timestamp, order_delivered_customer_date)::INTEGER AS delivery_days,
    count(*) AS order_count,
    (round(10000 * order_count / (SELECT count(*) FROM delivered)) / 100)::DECIMAL(12, 2) AS pct
FROM delivered
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY delivery_days
ORDER BY delivery_days
