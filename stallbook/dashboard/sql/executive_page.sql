WITH facts AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM (SELECT DISTINCT * FROM market_orders)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
        USING (order_id)
),
monthly AS (
    SELECT month,
        coalesce(sum(paid), 0)::DECIMAL(20, 2) AS sales,
        count(*) AS orders,
        count(DISTINCT customer_unique_id) AS customers
    FROM facts
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    (this.sales - earlier.sales)::DECIMAL(20, 2) AS sales_variance,
    this.orders - earlier.orders AS orders_variance,
    100 * sales_variance / nullif(earlier.sales, 0) AS sales_mom_pct,
    100 * orders_variance / earlier.orders AS orders_mom_pct,
    100 * (this.customers - earlier.customers) / nullif(earlier.customers, 0) AS customers_mom_pct,
    coalesce(printf('%+.1f%%', round(sales_mom_pct, 1)), 'n/a') AS sales_mom_label,
    coalesce(printf('%+.1f%%', round(orders_mom_pct, 1)), 'n/a') AS orders_mom_label,
    coalesce(printf('%+.1f%%', round(customers_mom_pct, 1)), 'n/a') AS customers_mom_label
FROM monthly AS this
LEFT JOIN monthly AS earlier ON earlier.month = this.month - INTERVAL 1 MONTH
ORDER BY this.month
