SELECT customer_unique_id, count(*) AS record_count
FROM customers
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL
