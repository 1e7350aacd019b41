WITH items AS (
    SELECT seller_id, seller_state, customer_state, price + freight_value AS revenue
    FROM order_items
    JOIN (SELECT DISTINCT * FROM market_orders) USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM sellers) USING (seller_id)
),
states AS (
    SELECT state,
        (SELECT count(DISTINCT seller_id) FROM sellers WHERE seller_state = state) AS sellers,
        (SELECT count(DISTINCT seller_id) FROM items WHERE seller_state = state) AS active_sellers,
        coalesce((SELECT sum(revenue) FROM items WHERE customer_state = state), 0)::DECIMAL(20, 2)
            AS bought_revenue,
        coalesce((SELECT sum(revenue) FROM items WHERE seller_state = state), 0)::DECIMAL(20, 2)
            AS sold_revenue,
        coalesce(
            (SELECT sum(revenue) FROM items WHERE seller_state = state AND customer_state = state), 0
        )::DECIMAL(20, 2) AS local_revenue
    FROM (SELECT customer_state AS state FROM customers UNION SELECT seller_state FROM sellers)
    WHERE state IS NOT NULL
)
SELECT *, 100 * local_revenue::DOUBLE / nullif(bought_revenue, 0) AS local_pct FROM states
