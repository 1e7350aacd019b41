SELECT year(order_purchase_timestamp)::INTEGER AS year,
    'Q' || quarter(order_purchase_timestamp) AS quarter,
    count(DISTINCT order_id) AS orders,
    sum(price + freight_value)::DECIMAL(20, 2) AS total_revenue
FROM order_items JOIN market_orders USING (order_id)
GROUP BY ALL
ORDER BY year, quarter
