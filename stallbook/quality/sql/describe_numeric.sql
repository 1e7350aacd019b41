WITH series (table_name, column_name, numbers) AS (
    SELECT 'order_items', 'order_item_id', list(order_item_id::DOUBLE) FROM order_items
    UNION ALL SELECT 'order_items', 'price', list(price) FROM order_items
    UNION ALL SELECT 'order_items', 'freight_value', list(freight_value) FROM order_items
    UNION ALL SELECT 'order_payments', 'payment_sequential', list(payment_sequential) FROM order_payments
    UNION ALL SELECT 'order_payments', 'payment_installments', list(payment_installments) FROM order_payments
    UNION ALL SELECT 'order_payments', 'payment_value', list(payment_value) FROM order_payments
    UNION ALL SELECT 'order_reviews', 'review_score', list(review_score) FROM order_reviews
)
SELECT table_name, column_name,
    count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max
FROM (SELECT table_name, column_name, unnest(coalesce(numbers, [NULL])) AS value FROM series)
GROUP BY ALL
