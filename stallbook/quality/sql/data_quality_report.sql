WITH null_counts AS (
    SELECT 'market_orders' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (
        order_approved_at, order_delivered_carrier_date, order_estimated_delivery_date
    )))
    FROM market_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) - count(COLUMNS(['order_id', 'product_id', 'seller_id', 'price']))
    FROM order_items
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, count(*) - count(COLUMNS('_id|score|comment'))
    FROM order_reviews
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) - count(COLUMNS('_id|category|_g$|_cm$'))
    FROM products
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) - count(COLUMNS(*))
    FROM customers
    UNION ALL BY NAME
    SELECT 'order_payments' AS table_name, count(*) - count(COLUMNS(*))
    FROM order_payments
    UNION ALL BY NAME
    SELECT 'sellers' AS table_name, count(*) - count(COLUMNS(*))
    FROM sellers
),
key_counts (table_name, subject, "rows", distinct_keys) AS (
    SELECT 'market_orders', 'order_id', count(*), count(DISTINCT order_id) FROM market_orders
    UNION ALL
    SELECT 'order_items', 'order_id,order_item_id', count(*), count(DISTINCT (order_id, order_item_id)) FROM order_items
    UNION ALL
    SELECT 'sellers', 'seller_id', count(*), count(DISTINCT seller_id) FROM sellers
    UNION ALL
    SELECT 'order_reviews', 'review_id', count(*), count(DISTINCT review_id) FROM order_reviews
),
unmatched (table_name, subject, result) AS (
    SELECT 'order_items', 'market_orders', count(DISTINCT order_id)
    FROM order_items ANTI JOIN market_orders USING (order_id)
    UNION ALL
    SELECT 'market_orders', 'order_items', count(DISTINCT order_id)
    FROM market_orders ANTI JOIN order_items USING (order_id)
    UNION ALL
    SELECT 'order_items', 'products', count(DISTINCT product_id)
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'products', 'order_items', count(DISTINCT product_id)
    FROM products ANTI JOIN order_items USING (product_id)
    UNION ALL
    SELECT 'order_items', 'sellers', count(DISTINCT seller_id)
    FROM order_items ANTI JOIN sellers USING (seller_id)
    UNION ALL
    SELECT 'sellers', 'order_items', count(DISTINCT seller_id)
    FROM sellers ANTI JOIN order_items USING (seller_id)
    UNION ALL
    SELECT 'order_payments', 'market_orders', count(DISTINCT order_id)
    FROM order_payments ANTI JOIN market_orders USING (order_id)
    UNION ALL
    SELECT 'market_orders', 'order_payments', count(DISTINCT order_id)
    FROM market_orders ANTI JOIN order_payments USING (order_id)
    UNION ALL
    SELECT 'order_reviews', 'market_orders', count(DISTINCT order_id)
    FROM order_reviews ANTI JOIN market_orders USING (order_id)
)
SELECT table_name, 'nulls' AS check_name, subject, result
FROM null_counts UNPIVOT (result FOR subject IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT table_name, check_name, subject, result
FROM key_counts UNPIVOT (result FOR check_name IN ("rows", distinct_keys))
UNION ALL
SELECT table_name, 'unmatched', subject, result FROM unmatched
