WITH catalog AS (
    SELECT product_id, product_category_name, product_category_name_english AS product_category
    FROM products LEFT JOIN category_translation USING (product_category_name)
),
sold AS (SELECT * FROM order_items JOIN catalog USING (product_id)),
bars (chart, label, value) AS (
    SELECT 'units_by_source_category', product_category_name, count(*) FROM sold GROUP BY 2
    UNION ALL
    SELECT 'units_by_category', product_category, count(*) FROM sold GROUP BY 2
    UNION ALL
    SELECT 'mean_score_by_category', product_category, avg(review_score)
    FROM sold LEFT JOIN order_reviews USING (order_id) GROUP BY 2
    UNION ALL
    SELECT 'customers_by_state', customer_state, count(*) FROM customers GROUP BY 2
    UNION ALL
    SELECT 'orders_by_hour', hour(order_purchase_timestamp)::VARCHAR, count(*)
    FROM market_orders GROUP BY 2
    UNION ALL
    SELECT 'orders_by_weekday', dayname(order_purchase_timestamp), count(*)
    FROM market_orders GROUP BY 2
    UNION ALL
    SELECT 'orders_by_month', month(order_purchase_timestamp)::VARCHAR, count(*)
    FROM market_orders GROUP BY 2
)
SELECT *, row_number() OVER (PARTITION BY chart ORDER BY value DESC, label)::INTEGER AS position
FROM bars
WHERE label IS NOT NULL
