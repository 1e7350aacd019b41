WITH labelled AS (
    SELECT order_id, 'payment_type' AS dimension, payment_type AS label FROM order_payments
    UNION
    SELECT order_id, 'installments',
        CASE payment_installments > 1 WHEN true THEN 'multiple' WHEN false THEN 'single' END
    FROM order_payments
)
SELECT dimension, label,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (order_status = 'delivered') AS delivered_orders,
    100 * delivered_orders / orders AS completion_pct
FROM labelled JOIN market_orders USING (order_id)
GROUP BY dimension, label
