WITH latest AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at)
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
current_orders AS (
    SELECT * FROM latest UNION SELECT * FROM market_orders ANTI JOIN latest USING (order_id)
),
versions AS (
    SELECT * FROM latest UNION SELECT * FROM market_orders SEMI JOIN latest USING (order_id)
),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL),
summary AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
        count(*) AS orders,
        count(*) FILTER (order_status = 'delivered') AS delivered_orders,
        coalesce(sum(paid), 0)::DECIMAL(20, 2) AS sales
    FROM current_orders LEFT JOIN paid USING (order_id)
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    EXISTS (FROM versions WHERE date_trunc('month', order_purchase_timestamp) = month) AS refreshed
FROM summary
