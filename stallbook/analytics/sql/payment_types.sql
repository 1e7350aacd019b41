SELECT payment_type,
    count(DISTINCT order_id) AS order_count,
    sum(payment_value)::DECIMAL(20, 2) AS total_value,
    (round(100 * total_value / count(payment_value)) / 100)::DECIMAL(12, 2) AS avg_value,
    (round(10000 * order_count / (SELECT count(DISTINCT order_id) FROM order_payments)) / 100)
        ::DECIMAL(12, 2) AS pct_of_orders
FROM order_payments
GROUP BY payment_type
ORDER BY order_count DESC, payment_type
