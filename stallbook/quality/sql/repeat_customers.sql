SELECT customer_unique_id, count(*) AS customer_id_count
FROM (SELECT DISTINCT * FROM customers)
GROUP BY ALL
HAVING customer_id_count > 1
ORDER BY customer_id_count DESC, customer_unique_id
LIMIT 20
