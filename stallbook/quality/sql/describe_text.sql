-- The added row of nulls keeps the columns of an empty table in the result.
WITH order_texts AS (
    SELECT order_id, customer_id, order_status,
        strftime(COLUMNS(* EXCLUDE (order_id, customer_id, order_status)), '%Y-%m-%d %H:%M:%S')
    FROM market_orders
    UNION ALL BY NAME SELECT NULL AS order_id
),
customer_texts AS (SELECT * FROM customers UNION ALL BY NAME SELECT NULL AS customer_id),
cells AS (
    SELECT 'market_orders' AS table_name, *
    FROM order_texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', *
    FROM customer_texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    sum(frequency)::BIGINT AS value_count,
    count(value) AS unique_count,
    first(value ORDER BY frequency DESC, value) AS top_value,
    nullif(max(frequency), 0) AS top_count
FROM (SELECT table_name, column_name, value, count(value) AS frequency FROM cells GROUP BY ALL)
GROUP BY ALL
