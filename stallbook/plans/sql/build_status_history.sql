WITH marked AS (
    SELECT *, row_number() OVER in_order = 1
        OR order_status IS DISTINCT FROM lag(order_status) OVER in_order AS starts
    FROM (SELECT DISTINCT order_id, changed_at, update_id, order_status FROM order_updates)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at, update_id)
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY order_id ORDER BY changed_at, update_id))::INT
        AS period_no
    FROM marked
),
periods AS (
    SELECT order_id, period_no, order_status, count(*) AS update_count,
        min(changed_at) AS valid_from,
        lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY period_no) AS valid_to
    FROM numbered
    GROUP BY order_id, period_no, order_status
)
SELECT *, date_sub('microsecond', valid_from, valid_to) / 3600e6 AS hours_in_status FROM periods
