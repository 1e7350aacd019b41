WITH facts AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM (SELECT DISTINCT * FROM market_orders)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
        USING (order_id)
),
items AS (
    SELECT order_id, count(*) AS units, sum(price + freight_value) AS billed
    FROM order_items
    GROUP BY ALL
)
SELECT order_id, customer_unique_id, customer_city, customer_state, order_status,
    month AS purchase_month,
    date_sub('day', order_estimated_delivery_date, order_delivered_customer_date)::INTEGER AS delay_days,
    order_delivered_customer_date > order_estimated_delivery_date AS is_late,
    coalesce(units, 0) AS item_count,
    billed::DECIMAL(20, 2) AS item_total,
    paid::DECIMAL(20, 2) AS payment_total,
    (SELECT avg(review_score) FROM order_reviews WHERE order_id = facts.order_id) AS avg_review_score
FROM facts LEFT JOIN items USING (order_id)
