WITH purchases AS (
    SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp AS bought
    FROM market_orders JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
),
visits AS (
    SELECT DISTINCT person,
        date_trunc('month', bought)::DATE AS month,
        month = min(month) OVER (PARTITION BY person) AS is_first
    FROM purchases
    WHERE bought IS NOT NULL
)
SELECT month,
    count(*) AS customers,
    count(*) FILTER (is_first) AS new_customers,
    count(*) FILTER (NOT is_first) AS repeat_customers
FROM visits
GROUP BY ALL
