WITH facts AS (
    SELECT *, date_diff('month', order_purchase_timestamp, max(order_purchase_timestamp) OVER ()) AS ago
    FROM (SELECT DISTINCT * FROM market_orders)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
        USING (order_id)
),
cards AS (
    UNPIVOT (
        SELECT ago, coalesce(sum(paid), 0) AS sales, count(*) AS orders,
            count(DISTINCT customer_unique_id) AS customers,
            count(DISTINCT customer_id) AS customer_records
        FROM facts GROUP BY ago
    ) ON sales, orders, customers, customer_records INTO NAME card VALUE value
),
compared AS (
    SELECT card, coalesce(max(value) FILTER (ago = 0), 0)::DECIMAL(20, 2) AS value,
        (max(value) FILTER (ago = 1))::DECIMAL(20, 2) AS previous_value
    FROM (VALUES ('sales'), ('orders'), ('customers'), ('customer_records')) names (card)
    LEFT JOIN cards USING (card)
    GROUP BY card
)
SELECT *, (value - previous_value)::DECIMAL(20, 2) AS variance,
    100 * (value - previous_value)::DOUBLE / nullif(previous_value, 0) AS mom_pct
FROM compared
