SELECT customer_city AS city, customer_state AS state,
    count(DISTINCT order_id) AS delivered_orders,
    count(DISTINCT order_id) FILTER (order_delivered_customer_date > order_estimated_delivery_date)
        AS late_orders,
    100 * late_orders / delivered_orders AS late_pct
FROM market_orders JOIN customers USING (customer_id)
WHERE order_status = 'delivered' AND customer_city IS NOT NULL
GROUP BY city, state
HAVING late_orders > 0
ORDER BY late_orders DESC, city, state
LIMIT 10
