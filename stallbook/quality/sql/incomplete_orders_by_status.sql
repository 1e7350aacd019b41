SELECT order_status,
    count(*) AS orders,
    count(*) FILTER (NOT EXISTS (FROM order_items WHERE order_id = placed.order_id)) AS without_items,
    count(*) FILTER (NOT EXISTS (FROM order_payments WHERE order_id = placed.order_id))
        AS without_payments,
    count(*) FILTER (NOT EXISTS (FROM order_reviews WHERE order_id = placed.order_id))
        AS without_reviews,
    count(*) - count(order_approved_at) AS not_approved,
    count(*) - count(order_delivered_carrier_date) AS not_shipped,
    count(*) - count(order_delivered_customer_date) AS not_received
FROM (SELECT DISTINCT * FROM market_orders) AS placed
GROUP BY ALL
