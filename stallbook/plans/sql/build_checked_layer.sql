WITH judged AS (
    SELECT 'market_orders' AS table_name, 'kept' AS outcome, NULL::DECIMAL(12, 2) AS amount,
        row_number() OVER (PARTITION BY t) AS place
    FROM market_orders t
    UNION ALL
    SELECT 'customers', 'kept', NULL, row_number() OVER (PARTITION BY t) FROM customers t
    UNION ALL
    SELECT 'products', 'kept', NULL, row_number() OVER (PARTITION BY t) FROM products t
    UNION ALL
    SELECT 'sellers', 'kept', NULL, row_number() OVER (PARTITION BY t) FROM sellers t
    UNION ALL
    SELECT 'order_items',
        CASE WHEN order_id NOT IN (SELECT order_id FROM market_orders) THEN 'unknown_order'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
                THEN 'unknown_product'
            WHEN seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers)
                THEN 'unknown_seller'
            ELSE 'kept' END,
        price, row_number() OVER (PARTITION BY t)
    FROM order_items t
    UNION ALL
    SELECT 'order_payments',
        if(order_id IN (SELECT order_id FROM market_orders), 'kept', 'unknown_order'),
        payment_value, row_number() OVER (PARTITION BY t)
    FROM order_payments t
    UNION ALL
    SELECT 'order_reviews',
        if(order_id IS NULL OR order_id IN (SELECT order_id FROM market_orders),
            'kept', 'unknown_order'),
        NULL, row_number() OVER (PARTITION BY t)
    FROM order_reviews t
)
SELECT table_name, if(place > 1, 'copy', outcome) AS outcome, count(*) AS row_count,
    CASE WHEN table_name IN ('order_items', 'order_payments')
        THEN coalesce(sum(amount), 0) END::DECIMAL(20, 2) AS amount
FROM judged
GROUP BY 1, 2
