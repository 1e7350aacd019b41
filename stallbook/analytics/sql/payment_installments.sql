SELECT payment_installments AS installments,
    count(DISTINCT order_id) AS order_count,
    sum(payment_value)::DECIMAL(20, 2) AS total_value,
    (round(100 * total_value / count(payment_value)) / 100)::DECIMAL(12, 2) AS avg_value
FROM order_payments
GROUP BY installments
ORDER BY installments
