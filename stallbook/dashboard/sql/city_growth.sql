WITH facts AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM (SELECT DISTINCT * FROM market_orders)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
        USING (order_id)
),
monthly AS (
    SELECT customer_city AS city, customer_state AS state, month,
        coalesce(sum(paid), 0)::DECIMAL(20, 2) AS sales
    FROM facts
    WHERE month IS NOT NULL AND customer_city IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    earlier.sales AS previous_sales,
    (this.sales - earlier.sales)::DECIMAL(20, 2) AS sales_variance,
    100 * sales_variance / nullif(earlier.sales, 0) AS sales_mom_pct
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.city = this.city
    AND earlier.state IS NOT DISTINCT FROM this.state
    AND earlier.month = this.month - INTERVAL 1 MONTH
