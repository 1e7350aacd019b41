SELECT *, count(*) OVER () AS orders_with_multiple_payments
FROM (SELECT order_id, count(*) AS payment_count FROM order_payments GROUP BY ALL)
WHERE payment_count > 1
ORDER BY payment_count DESC, order_id
LIMIT 20
