WITH orders AS (
    SELECT DISTINCT order_id, order_purchase_timestamp::DATE AS bought,
        order_approved_at::DATE AS approved, order_delivered_carrier_date::DATE AS shipped,
        order_delivered_customer_date::DATE AS delivered, order_estimated_delivery_date::DATE AS due
    FROM market_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_status IS DISTINCT FROM 'canceled'
        AND (order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL)
),
calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM orders
),
staged AS (
    SELECT *, CASE WHEN shipped <= calendar_date THEN 3 WHEN approved <= calendar_date THEN 2
        ELSE 1 END AS stage
    FROM calendar
    LEFT JOIN orders ON bought <= calendar_date AND calendar_date < coalesce(delivered, 'infinity')
)
SELECT calendar_date, count(order_id) AS open_orders,
    count(order_id) FILTER (stage = 1) AS awaiting_approval,
    count(order_id) FILTER (stage = 2) AS awaiting_carrier,
    count(order_id) FILTER (stage = 3) AS in_transit,
    count(order_id) FILTER (due <= calendar_date) AS overdue_orders,
    avg(calendar_date - bought) AS avg_age_days
FROM staged
GROUP BY calendar_date
