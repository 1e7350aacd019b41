SELECT order_status, count(*) AS orders, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (SELECT DISTINCT * FROM market_orders)
WHERE order_status IS DISTINCT FROM 'delivered'
GROUP BY order_status
ORDER BY orders DESC, order_status
