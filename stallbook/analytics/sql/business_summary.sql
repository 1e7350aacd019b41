SELECT * FROM (VALUES
    ('Total Revenue', (SELECT sum(price + freight_value) FROM order_items)::VARCHAR),
    ('Total Orders', (SELECT count(DISTINCT order_id) FROM market_orders)::VARCHAR),
    ('Total Order Items', (SELECT count(*) FROM order_items)::VARCHAR),
    ('Average Order Value', (
        SELECT round(100 * sum(price + freight_value) / count(DISTINCT order_id)) / 100
        FROM order_items JOIN market_orders USING (order_id)
    )::DECIMAL(20, 2)::VARCHAR),
    ('Total Customers', (SELECT count(DISTINCT customer_id) FROM customers)::VARCHAR),
    ('Total Sellers', (SELECT count(DISTINCT seller_id) FROM sellers)::VARCHAR),
    ('Total Product Categories', (
        SELECT count(DISTINCT product_category_name_english)
        FROM products JOIN category_translation USING (product_category_name)
    )::VARCHAR)
) AS summary (metric, value)
