WITH texts AS (
    SELECT 'market_orders' AS table_name, {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM market_orders
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM customers
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM order_items
    UNION ALL BY NAME
    SELECT 'products' AS table_name, {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM products
    UNION ALL BY NAME
    SELECT 'sellers' AS table_name, {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM sellers
    UNION ALL BY NAME
    SELECT 'order_payments' AS table_name, {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM order_payments
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM order_reviews
    UNION ALL BY NAME
    SELECT 'geolocations' AS table_name, {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM geolocations
    UNION ALL BY NAME
    SELECT 'category_translation' AS table_name, {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM category_translation
),
stored AS (
    SELECT table_name, column_name, content.kind,
        coalesce(content.cells, []) AS cells,
        [cell FOR cell IN coalesce(content.cells, []) IF cell <> ''] AS filled
    FROM texts UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT table_name, column_name,
    len(cells) AS row_count,
    len(cells) - len(filled) AS null_count,
    len(list_distinct([if(kind = 'DOUBLE' AND cell = '-0.0', '0.0', cell) FOR cell IN filled]))
        AS distinct_count,
    if(kind = 'VARCHAR', coalesce(list_sum([length(cell) FOR cell IN filled]), 0), NULL)::BIGINT
        AS total_chars
FROM stored
