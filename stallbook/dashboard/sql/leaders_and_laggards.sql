WITH facts AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM (SELECT DISTINCT * FROM market_orders)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
        USING (order_id)
),
amounts (dimension, name, state, amount) AS (
    SELECT 'category', product_category_name_english, NULL, coalesce(sum(price + freight_value), 0)
    FROM facts
    JOIN order_items USING (order_id)
    JOIN (SELECT DISTINCT * FROM products) USING (product_id)
    JOIN category_translation USING (product_category_name)
    GROUP BY 2
    UNION ALL
    SELECT 'city', customer_city, customer_state, coalesce(sum(paid), 0)
    FROM facts
    WHERE customer_city IS NOT NULL
    GROUP BY 2, 3
)
SELECT dimension, side,
    row_number() OVER (
        PARTITION BY dimension, side ORDER BY if(side = 'top', -amount, amount), name, state
    )::INTEGER AS position,
    name, state, amount::DECIMAL(20, 2) AS amount
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM amounts)
QUALIFY position <= 5
