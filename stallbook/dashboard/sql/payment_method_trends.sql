WITH sums AS (
    SELECT grain, date_trunc(grain, order_purchase_timestamp)::DATE AS period_start, payment_type,
        coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS sales, count(DISTINCT order_id) AS orders
    FROM order_payments
    JOIN (SELECT DISTINCT * FROM market_orders) USING (order_id),
        (VALUES ('day'), ('month'), ('quarter'), ('year')) grains (grain)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
),
totals AS (SELECT grain, period_start, nullif(sum(sales), 0)::DOUBLE AS total FROM sums GROUP BY ALL)
SELECT now.*, 100 * now.sales / totals.total AS share_pct,
    100 * coalesce(before.sales, 0) / earlier.total AS previous_share_pct
FROM sums now
JOIN totals ON totals.grain = now.grain AND totals.period_start = now.period_start
LEFT JOIN totals earlier
    ON earlier.grain = now.grain AND earlier.period_start = date_trunc(now.grain, now.period_start - 1)
LEFT JOIN sums before
    ON before.grain = now.grain AND before.period_start = earlier.period_start
        AND before.payment_type IS NOT DISTINCT FROM now.payment_type
