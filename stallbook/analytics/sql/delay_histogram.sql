WITH delays AS (
    SELECT floor(
        date_sub('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 864e8
    )::INTEGER AS delay
    FROM market_orders
    WHERE order_status = 'delivered' AND delay IS NOT NULL
),
bins AS (
    SELECT unnest(range(1, 501))::INTEGER AS bin,
        min(delay) - if(min(delay) = max(delay), 0.5, 0) AS low,
        greatest(max(delay) - min(delay), 1) * 0.002 AS width
    FROM delays
    HAVING count(*) > 0
)
SELECT bin,
    (low + width * (bin - 1))::DECIMAL(12, 3) AS lower_bound,
    (low + width * bin)::DECIMAL(12, 3) AS upper_bound,
    count(delay) AS order_count
FROM bins
LEFT JOIN delays
    ON delay >= low + width * (bin - 1) AND delay < low + width * bin + (bin = 500)::INTEGER
GROUP BY ALL
