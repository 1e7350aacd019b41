WITH facts AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM (SELECT DISTINCT * FROM market_orders)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
        USING (order_id)
),
catalog AS (
    SELECT product_id, product_category_name, product_category_name_english AS product_category
    FROM products LEFT JOIN category_translation USING (product_category_name)
),
monthly AS (
    SELECT month,
        coalesce(sum(paid), 0)::DECIMAL(20, 2) AS sales,
        count(*) AS orders,
        count(DISTINCT customer_unique_id) AS customers,
        100 * count(*) FILTER (order_status = 'delivered') / count(*) AS delivered_pct
    FROM facts
    WHERE customer_state IN ('VL', 'QR', 'ZM')
        AND order_id IN (
            SELECT order_id FROM order_items JOIN catalog USING (product_id)
            WHERE product_category IN ('hammocks', 'tea_ware', 'rain_gear')
        )
    GROUP BY ALL
),
selected (month) AS (VALUES (DATE '2018-02-01'), (DATE '2018-03-01'), (DATE '2018-06-01'))
SELECT selected.month,
    coalesce(this.sales, 0) AS sales,
    coalesce(this.orders, 0) AS orders,
    coalesce(this.customers, 0) AS customers,
    this.delivered_pct,
    earlier.sales AS previous_sales,
    100 * (coalesce(this.sales, 0) - earlier.sales) / nullif(earlier.sales, 0) AS sales_mom_pct
FROM selected
LEFT JOIN monthly AS this ON this.month = selected.month
LEFT JOIN monthly AS earlier ON earlier.month = selected.month - INTERVAL 1 MONTH
ORDER BY selected.month
