WITH counts (table_name, row_count, filled) AS (
    SELECT 'market_orders', count(*), [unpack(count(COLUMNS(*)))] FROM market_orders
    UNION ALL SELECT 'customers', count(*), [unpack(count(COLUMNS(*)))] FROM customers
    UNION ALL SELECT 'order_items', count(*), [unpack(count(COLUMNS(*)))] FROM order_items
    UNION ALL SELECT 'products', count(*), [unpack(count(COLUMNS(*)))] FROM products
    UNION ALL SELECT 'sellers', count(*), [unpack(count(COLUMNS(*)))] FROM sellers
    UNION ALL SELECT 'order_payments', count(*), [unpack(count(COLUMNS(*)))] FROM order_payments
    UNION ALL SELECT 'order_reviews', count(*), [unpack(count(COLUMNS(*)))] FROM order_reviews
    UNION ALL SELECT 'geolocations', count(*), [unpack(count(COLUMNS(*)))] FROM geolocations
    UNION ALL SELECT 'category_translation', count(*), [unpack(count(COLUMNS(*)))] FROM category_translation
)
SELECT table_name,
    len(filled)::INTEGER AS column_count,
    row_count,
    (row_count * column_count - list_sum(filled))::BIGINT AS null_cells
FROM counts
