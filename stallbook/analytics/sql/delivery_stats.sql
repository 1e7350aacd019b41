WITH delivered AS (
    SELECT order_id,
        order_delivered_customer_date > order_estimated_delivery_date AS late,
        date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay
    FROM market_orders
    WHERE order_status = 'delivered'
),
figures AS (
    SELECT count(DISTINCT order_id)::VARCHAR AS "Total Delivered Orders",
        (count(DISTINCT order_id) FILTER (NOT late))::VARCHAR AS "On-Time Deliveries",
        (count(DISTINCT order_id) FILTER (late))::VARCHAR AS "Late Deliveries",
        (round(avg(100 * delay)) / 100)::DECIMAL(12, 2)::VARCHAR AS "Average Delay (Days)",
        replace(median(delay)::DECIMAL(12, 1)::VARCHAR, '.0', '') AS "Median Delay (Days)"
    FROM delivered
)
SELECT metric, value FROM figures UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
