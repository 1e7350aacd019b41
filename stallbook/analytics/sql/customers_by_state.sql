SELECT customer_state AS state,
    count(*) AS total_customers,
    count(*) FILTER (customer_id IN (SELECT customer_id FROM market_orders)) AS customers_with_orders
FROM (SELECT DISTINCT * FROM customers)
GROUP BY ALL
ORDER BY total_customers DESC, state
