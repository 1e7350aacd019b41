WITH facts AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM (SELECT DISTINCT * FROM market_orders)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
        USING (order_id)
),
timed AS (
    SELECT *, order_status = 'delivered' AS delivered,
        order_delivered_customer_date > order_estimated_delivery_date AS late,
        date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay
    FROM facts
)
SELECT coalesce(sum(paid), 0)::DECIMAL(20, 2) AS sales,
    count(*) AS orders,
    count(DISTINCT customer_unique_id) AS customers,
    100 * count(*) FILTER (delivered) / nullif(count(*), 0) AS delivered_pct,
    100 * count(*) FILTER (delivered AND NOT late) / nullif(count(*) FILTER (delivered), 0)
        AS on_time_pct,
    avg(delay) AS avg_delay_days,
    avg(delay) FILTER (late) AS avg_late_delay_days
FROM timed
