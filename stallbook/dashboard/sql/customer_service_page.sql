WITH facts AS (
    SELECT order_id,
        unnest(['all', strftime(order_purchase_timestamp, '%Y-%m')]) AS period,
        order_status = 'delivered' AS delivered,
        order_delivered_customer_date > order_estimated_delivery_date AS late,
        date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay
    FROM (SELECT DISTINCT * FROM market_orders)
),
periods AS (SELECT period FROM facts WHERE period IS NOT NULL UNION SELECT 'all')
SELECT period,
    count(order_id) AS orders,
    count(*) FILTER (delivered) AS delivered_orders,
    100 * delivered_orders / nullif(orders, 0) AS delivered_pct,
    100 * count(*) FILTER (delivered AND NOT late) / nullif(delivered_orders, 0) AS on_time_pct,
    avg(delay) AS avg_delay_days,
    avg(delay) FILTER (late) AS avg_late_delay_days
FROM periods LEFT JOIN facts USING (period)
GROUP BY period
