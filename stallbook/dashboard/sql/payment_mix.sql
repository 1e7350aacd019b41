WITH payments AS (
    SELECT unnest(['all', strftime(order_purchase_timestamp, '%Y-%m')]) AS period,
        payment_type, payment_value
    FROM order_payments JOIN (SELECT DISTINCT * FROM market_orders) USING (order_id)
),
mix AS (
    SELECT period, payment_type, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS sales
    FROM payments
    WHERE period IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * sales / nullif(sum(sales) OVER (PARTITION BY period), 0) AS share_pct FROM mix
