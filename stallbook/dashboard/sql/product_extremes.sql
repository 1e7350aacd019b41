WITH sold AS (
    SELECT product_id, product_category_name_english AS product_category, count(*) AS units_sold,
        coalesce(sum(price + freight_value), 0)::DECIMAL(20, 2) AS revenue
    FROM order_items
    LEFT JOIN (SELECT DISTINCT * FROM products) USING (product_id)
    LEFT JOIN category_translation USING (product_category_name)
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM market_orders)
    GROUP BY ALL
)
SELECT ranked_by, side,
    (row_number() OVER (
        PARTITION BY ranked_by, side
        ORDER BY sign * if(ranked_by = 'revenue', revenue, units_sold), product_id
    ))::INT AS position,
    sold.*
FROM sold, (VALUES ('revenue'), ('units_sold')) measures (ranked_by),
    (VALUES ('top', -1), ('bottom', 1)) sides (side, sign)
QUALIFY position <= 5
