WITH statuses AS (
    SELECT order_status,
        count(DISTINCT order_id) AS orders,
        if(order_status = 'delivered', NULL, orders) AS stuck
    FROM market_orders
    GROUP BY order_status
)
SELECT order_status,
    row_number() OVER (ORDER BY orders DESC, order_status)::INTEGER AS position,
    orders,
    100 * orders / sum(orders) OVER () AS share_pct,
    100 * stuck / sum(stuck) OVER () AS undelivered_share_pct
FROM statuses
ORDER BY position
