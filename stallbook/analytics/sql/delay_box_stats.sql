WITH delays AS (
    SELECT floor(
        date_sub('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 864e8
    )::INTEGER AS delay
    FROM market_orders
    WHERE order_status = 'delivered' AND delay IS NOT NULL
),
boxed AS (
    SELECT delay,
        quantile_cont(delay, 0.25) OVER () AS lower_edge,
        quantile_cont(delay, 0.75) OVER () AS upper_edge,
        delay < lower_edge - 1.5 * (upper_edge - lower_edge) AS too_low,
        delay > upper_edge + 1.5 * (upper_edge - lower_edge) AS too_high
    FROM delays
)
SELECT count(*) AS order_count,
    min(lower_edge) AS q1, median(delay) AS median, min(upper_edge) AS q3,
    min(delay) FILTER (NOT too_low) AS whisker_low,
    max(delay) FILTER (NOT too_high) AS whisker_high,
    count(*) FILTER (too_low) AS outliers_low,
    count(*) FILTER (too_high) AS outliers_high
FROM boxed
