WITH facts AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM (SELECT DISTINCT * FROM market_orders)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
        USING (order_id)
),
catalog AS (
    SELECT product_id, product_category_name, product_category_name_english AS product_category
    FROM products LEFT JOIN category_translation USING (product_category_name)
)
SELECT order_id, order_status, order_purchase_timestamp, customer_city, customer_state,
    coalesce(paid, 0)::DECIMAL(20, 2) AS sales,
    date_sub('day', order_estimated_delivery_date, order_delivered_customer_date)::INTEGER AS delay_days,
    (SELECT avg(review_score) FROM order_reviews WHERE order_id = facts.order_id) AS review_score
FROM facts
WHERE order_id IN (
    SELECT order_id FROM order_items JOIN catalog USING (product_id)
    WHERE product_category IN ('hammocks', 'desk_lamps')
)
