SELECT month(order_purchase_timestamp)::INTEGER AS month,
    count(DISTINCT order_id) AS orders,
    sum(price + freight_value)::DECIMAL(20, 2) AS total_revenue,
    (round(100 * total_revenue / count(price + freight_value)) / 100)::DECIMAL(20, 2) AS avg_order_value
FROM order_items JOIN market_orders USING (order_id)
GROUP BY month
ORDER BY month
