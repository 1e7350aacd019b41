SELECT order_purchase_timestamp::DATE AS purchase_date,
    count(*) AS orders,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders,
    count(*) FILTER (
        order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date
    ) AS late_orders
FROM (SELECT DISTINCT * FROM market_orders)
WHERE purchase_date IS NOT NULL
GROUP BY ALL
