WITH durations AS (
    SELECT order_status,
        unnest(['delivery_delay', 'purchase_to_delivery']) AS measure,
        date_sub(
            'microsecond',
            unnest([order_estimated_delivery_date, order_purchase_timestamp]),
            order_delivered_customer_date
        ) / 1e6 AS seconds
    FROM market_orders
),
wanted (measure, scope) AS (
    VALUES ('delivery_delay', 'all'), ('delivery_delay', 'delivered'),
        ('purchase_to_delivery', 'all'), ('purchase_to_delivery', 'delivered')
),
scoped AS (
    SELECT measure, scope, if(scope IN ('all', order_status), seconds, NULL) AS value
    FROM wanted LEFT JOIN durations USING (measure)
)
SELECT measure, scope,
    count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max
FROM scoped
GROUP BY ALL
