SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
    year(order_purchase_timestamp)::INTEGER AS year,
    month(order_purchase_timestamp)::INTEGER AS month_number,
    count(DISTINCT order_id) AS orders_count,
    sum(price + freight_value)::DECIMAL(20, 2) AS total_revenue
FROM order_items JOIN market_orders USING (order_id)
GROUP BY ALL
ORDER BY month
