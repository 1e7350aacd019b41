WITH days AS (
    SELECT unnest(generate_series(
        min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY
    ))::DATE AS purchase_date
    FROM market_orders
),
daily AS (
    SELECT purchase_date, dayname(purchase_date) AS day_of_week, count(DISTINCT order_id) AS orders
    FROM days LEFT JOIN market_orders ON order_purchase_timestamp::DATE = purchase_date
    GROUP BY ALL
)
SELECT *,
    if(count(*) OVER four_weeks = 28, avg(orders) OVER four_weeks, NULL) AS baseline,
    orders / nullif(baseline, 0) AS lift
FROM daily
WINDOW four_weeks AS (ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
