WITH persons AS (
    SELECT count(DISTINCT order_id) AS order_count
    FROM customers LEFT JOIN market_orders USING (customer_id)
    GROUP BY customer_unique_id
)
SELECT order_count, count(*) AS num_customers
FROM persons
GROUP BY ALL
ORDER BY order_count DESC
