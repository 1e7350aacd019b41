SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
    payment_type,
    count(*) AS payments,
    coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS sales
FROM (SELECT DISTINCT * FROM order_payments)
LEFT JOIN (SELECT DISTINCT * FROM market_orders) USING (order_id)
GROUP BY ALL
