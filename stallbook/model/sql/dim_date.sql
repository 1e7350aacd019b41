WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(order_purchase_timestamp)), 1, 1),
        make_date(year(max(order_purchase_timestamp)), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM market_orders
)
SELECT calendar_date,
    year(calendar_date)::INTEGER AS year,
    quarter(calendar_date)::INTEGER AS quarter,
    month(calendar_date)::INTEGER AS month,
    strftime(calendar_date, '%Y-%m') AS year_month,
    dayofweek(calendar_date)::INTEGER AS weekday_number,
    dayname(calendar_date) AS day_of_week
FROM days
