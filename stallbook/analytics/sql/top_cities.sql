SELECT customer_city AS city, customer_state AS state,
    count(DISTINCT order_id) AS total_orders,
    sum(price + freight_value)::DECIMAL(20, 2) AS total_revenue
FROM order_items JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
GROUP BY ALL
ORDER BY total_orders DESC, city, state
LIMIT 10
