WITH counts (table_name, compared, total_rows, different) AS (
    SELECT 'market_orders', '*', count(*), count(DISTINCT market_orders) FROM market_orders
    UNION ALL
    SELECT 'order_items', '*', count(*), count(DISTINCT order_items) FROM order_items
    UNION ALL
    SELECT 'order_items', 'order_id', count(*), count(DISTINCT row(order_id)) FROM order_items
    UNION ALL
    SELECT 'order_items', 'order_id,order_item_id', count(*), count(DISTINCT row(order_id, order_item_id)) FROM order_items
    UNION ALL
    SELECT 'customers', 'customer_unique_id', count(*), count(DISTINCT row(customer_unique_id)) FROM customers
    UNION ALL
    SELECT 'order_payments', 'order_id', count(*), count(DISTINCT row(order_id)) FROM order_payments
    UNION ALL
    SELECT 'sellers', '*', count(*), count(DISTINCT sellers) FROM sellers
    UNION ALL
    SELECT 'sellers', 'seller_id', count(*), count(DISTINCT row(seller_id)) FROM sellers
    UNION ALL
    SELECT 'order_reviews', '*', count(*), count(DISTINCT order_reviews) FROM order_reviews
    UNION ALL
    SELECT 'order_reviews', 'order_id', count(*), count(DISTINCT row(order_id)) FROM order_reviews
    UNION ALL
    SELECT 'products', 'product_id', count(*), count(DISTINCT row(product_id)) FROM products
    UNION ALL
    SELECT 'geolocations', '*', count(*), count(DISTINCT geolocations) FROM geolocations
)
SELECT table_name, compared, total_rows, total_rows - different AS surplus_rows FROM counts
