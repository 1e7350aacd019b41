WITH facts AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM (SELECT DISTINCT * FROM market_orders)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
        USING (order_id)
),
categories AS (
    SELECT order_id, product_category_name_english AS product_category
    FROM order_items
    JOIN products USING (product_id)
    JOIN category_translation USING (product_category_name)
    UNION SELECT order_id, NULL FROM facts
),
months AS (
    SELECT order_id, strftime(month, '%Y-%m') AS year_month FROM facts
    UNION SELECT order_id, NULL FROM facts
),
states AS (SELECT order_id, customer_state AS state FROM facts UNION SELECT order_id, NULL FROM facts)
SELECT year_month, state, product_category,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS sales,
    count(*) AS orders,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders,
    count(DISTINCT customer_unique_id) AS customers
FROM facts JOIN months USING (order_id) JOIN states USING (order_id) JOIN categories USING (order_id)
GROUP BY ALL
