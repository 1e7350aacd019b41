SELECT order_id,
    last(order_status ORDER BY changed_at, update_id) AS order_status,
    count(DISTINCT update_id) AS update_count,
    min(changed_at) AS first_changed_at,
    max(changed_at) AS last_changed_at
FROM order_updates
GROUP BY order_id
