SELECT order_status,
    count(*) AS order_count,
    (round(10000 * order_count / (SELECT count(*) FROM market_orders)) / 100)::DECIMAL(12, 2)
        AS pct_of_total,
    coalesce(sum(price + freight_value), 0)::DECIMAL(20, 2) AS total_value
FROM market_orders LEFT JOIN order_items USING (order_id)
GROUP BY order_status
ORDER BY order_count DESC, order_status
