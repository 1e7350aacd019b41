WITH checks (left_table, right_table, counted_column, join_type, alone, joined) AS (
    SELECT 'market_orders', 'order_items', 'order_id', 'left',
        (SELECT [count(*), count(DISTINCT order_id)] FROM market_orders),
        [count(*), count(DISTINCT market_orders.order_id)]
    FROM market_orders LEFT JOIN order_items USING (order_id)
    UNION ALL
    SELECT 'order_items', 'products', 'order_item_id', 'left',
        (SELECT [count(*), count(DISTINCT order_item_id)] FROM order_items),
        [count(*), count(DISTINCT order_items.order_item_id)]
    FROM order_items LEFT JOIN products USING (product_id)
    UNION ALL
    SELECT 'order_items', 'sellers', 'order_item_id', 'left',
        (SELECT [count(*), count(DISTINCT order_item_id)] FROM order_items),
        [count(*), count(DISTINCT order_items.order_item_id)]
    FROM order_items LEFT JOIN sellers USING (seller_id)
    UNION ALL
    SELECT 'order_items', 'sellers', 'seller_id', 'left',
        (SELECT [count(*), count(DISTINCT seller_id)] FROM order_items),
        [count(*), count(DISTINCT order_items.seller_id)]
    FROM order_items LEFT JOIN sellers USING (seller_id)
    UNION ALL
    SELECT 'products', 'order_items', 'product_id', 'left',
        (SELECT [count(*), count(DISTINCT product_id)] FROM products),
        [count(*), count(DISTINCT products.product_id)]
    FROM products LEFT JOIN order_items USING (product_id)
    UNION ALL
    SELECT 'market_orders', 'order_payments', 'order_id', 'right',
        (SELECT [count(*), count(DISTINCT order_id)] FROM market_orders),
        [count(*), count(DISTINCT order_payments.order_id)]
    FROM market_orders RIGHT JOIN order_payments USING (order_id)
    UNION ALL
    SELECT 'sellers', 'order_items', 'seller_id', 'right',
        (SELECT [count(*), count(DISTINCT seller_id)] FROM sellers),
        [count(*), count(DISTINCT order_items.seller_id)]
    FROM sellers RIGHT JOIN order_items USING (seller_id)
    UNION ALL
    SELECT 'market_orders', 'order_reviews', 'order_id', 'right',
        (SELECT [count(*), count(DISTINCT order_id)] FROM order_reviews),
        [count(*), count(DISTINCT order_reviews.order_id)]
    FROM market_orders RIGHT JOIN order_reviews USING (order_id)
)
SELECT left_table, right_table, counted_column, join_type,
    alone[1] AS rows_before, joined[1] AS rows_after,
    alone[2] AS distinct_before, joined[2] AS distinct_after
FROM checks
