WITH sales AS (
    SELECT customer_state AS state, coalesce(sum(price + freight_value), 0) AS revenue
    FROM order_items JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT state,
    (row_number() OVER leaders)::INTEGER AS position,
    revenue::DECIMAL(20, 2) AS revenue,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS share_pct,
    100 * sum(revenue) OVER leaders / nullif(sum(revenue) OVER (), 0) AS cumulative_pct,
    share_pct < 1 AS under_one_pct
FROM sales
WINDOW leaders AS (ORDER BY revenue DESC, state)
ORDER BY position
