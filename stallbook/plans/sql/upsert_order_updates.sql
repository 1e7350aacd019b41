WITH latest AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at)
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, if(order_id IN (SELECT order_id FROM market_orders), 'updated', 'inserted') AS merge_action
FROM latest
UNION
SELECT *, 'kept' FROM market_orders ANTI JOIN latest USING (order_id)
