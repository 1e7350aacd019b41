WITH facts AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM (SELECT DISTINCT * FROM market_orders)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
        USING (order_id)
),
days AS (
    SELECT unnest(generate_series(
        make_date(year(min(month)), 1, 1), make_date(year(max(month)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS day
    FROM facts
)
SELECT grain,
    date_trunc(grain, day)::DATE AS period_start,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS sales,
    count(order_id) AS orders,
    count(DISTINCT customer_unique_id) AS customers
FROM (SELECT day, unnest(['day', 'month', 'quarter', 'year']) AS grain FROM days)
LEFT JOIN facts ON order_purchase_timestamp::DATE = day
GROUP BY ALL
