WITH delivered AS (
    SELECT order_id, customer_id,
        date_sub('day', order_purchase_timestamp, order_delivered_customer_date) AS days,
        date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay
    FROM market_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT customer_state AS state,
    count(DISTINCT order_id) AS delivered_orders,
    (round(avg(100 * days)) / 100)::DECIMAL(12, 2) AS avg_delivery_days,
    (round(avg(100 * delay)) / 100)::DECIMAL(12, 2) AS avg_delay_days
FROM delivered JOIN customers USING (customer_id)
GROUP BY ALL
ORDER BY avg_delivery_days DESC NULLS FIRST, state
