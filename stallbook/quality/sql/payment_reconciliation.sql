WITH billed AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS owed
    FROM order_items
    GROUP BY ALL
),
settled AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS paid, count(*) AS payments
    FROM order_payments
    GROUP BY ALL
)
SELECT order_id,
    coalesce(owed, 0)::DECIMAL(20, 2) AS item_total,
    coalesce(paid, 0)::DECIMAL(20, 2) AS payment_total,
    coalesce(payments, 0) AS payment_count,
    (payment_total - item_total)::DECIMAL(20, 2) AS difference,
    CASE
        WHEN owed IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payment'
        WHEN paid > owed THEN 'overpaid'
        WHEN paid < owed THEN 'underpaid'
    END AS outcome
FROM billed FULL JOIN settled USING (order_id)
WHERE outcome IS NOT NULL
