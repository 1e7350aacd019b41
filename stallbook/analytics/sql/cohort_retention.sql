WITH purchases AS (
    SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp AS bought
    FROM market_orders JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
),
members AS (
    SELECT person,
        date_trunc('month', min(bought))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM purchases
    GROUP BY person
)
SELECT cohort_month,
    date_diff('month', cohort_month, bought)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT person) AS active_customers,
    100 * active_customers / cohort_size AS retention_pct
FROM purchases JOIN members USING (person)
WHERE bought IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
