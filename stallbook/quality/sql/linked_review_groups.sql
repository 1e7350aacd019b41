WITH RECURSIVE filed AS (
    SELECT DISTINCT review_id, order_id, min(order_id) OVER (PARTITION BY review_id) AS partner
    FROM order_reviews
    WHERE order_id IS NOT NULL
),
links AS (SELECT order_id, partner FROM filed UNION SELECT partner, order_id FROM filed),
reached AS (
    SELECT order_id, order_id AS origin FROM filed
    UNION
    SELECT partner, origin FROM reached JOIN links USING (order_id) WHERE origin < partner
),
members AS (SELECT order_id, min(origin) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders, count(DISTINCT review_id) AS group_reviews
    FROM members JOIN filed USING (order_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
