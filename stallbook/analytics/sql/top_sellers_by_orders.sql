SELECT sellers.*,
    count(DISTINCT order_id) AS total_orders,
    sum(price + freight_value)::DECIMAL(20, 2) AS total_revenue
FROM sellers JOIN order_items USING (seller_id)
GROUP BY ALL
ORDER BY total_orders DESC, seller_id
LIMIT 10
