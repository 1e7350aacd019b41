SELECT sellers.*,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items,
    sum(price)::DECIMAL(20, 2) AS total_sales,
    sum(freight_value)::DECIMAL(20, 2) AS total_freight,
    (round(100 * sum(price) / count(price)) / 100)::DECIMAL(12, 2) AS avg_item_price
FROM sellers JOIN order_items USING (seller_id)
GROUP BY ALL
ORDER BY total_sales DESC NULLS FIRST, seller_id
LIMIT 10
