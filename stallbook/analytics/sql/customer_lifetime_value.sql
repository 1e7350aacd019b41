SELECT customer_unique_id,
    count(DISTINCT customer_id) AS customer_ids,
    count(DISTINCT order_id) AS total_orders,
    sum(price + freight_value)::DECIMAL(20, 2) AS lifetime_value
FROM customers LEFT JOIN market_orders USING (customer_id) LEFT JOIN order_items USING (order_id)
GROUP BY ALL
HAVING total_orders > 0
ORDER BY total_orders DESC, customer_unique_id
LIMIT 20
