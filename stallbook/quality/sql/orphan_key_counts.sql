WITH ids (table_name, key_column, id) AS (
    SELECT 'market_orders', 'order_id', order_id FROM market_orders
    UNION SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION SELECT 'order_payments', 'order_id', order_id FROM order_payments
    UNION SELECT 'order_reviews', 'order_id', order_id FROM order_reviews
    UNION SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION SELECT 'products', 'product_id', product_id FROM products
    UNION SELECT 'order_items', 'seller_id', seller_id FROM order_items
    UNION SELECT 'sellers', 'seller_id', seller_id FROM sellers
),
pairs (from_table, to_table, key_column) AS (
    VALUES ('market_orders', 'order_items', 'order_id'),
        ('market_orders', 'order_payments', 'order_id'),
        ('market_orders', 'order_reviews', 'order_id'),
        ('order_items', 'products', 'product_id'),
        ('order_items', 'sellers', 'seller_id')
),
links AS (SELECT * FROM pairs UNION ALL SELECT to_table, from_table, key_column FROM pairs),
sides AS (
    SELECT from_table, to_table, key_column, id,
        bool_or(table_name = from_table) AS here,
        bool_or(table_name = to_table) AS there
    FROM links LEFT JOIN ids USING (key_column)
    GROUP BY ALL
)
SELECT from_table, to_table, key_column,
    count(id) FILTER (here) AS from_keys,
    count(id) FILTER (there) AS to_keys,
    count(id) FILTER (here AND there) AS shared_keys,
    from_keys - shared_keys AS orphan_keys,
    if(bool_or(there AND id IS NULL), 0, orphan_keys) AS certain_orphan_keys
FROM sides
GROUP BY from_table, to_table, key_column
