WITH seller_orders AS (SELECT seller_id, order_id, sum(price) AS sales FROM order_items GROUP BY ALL),
scores AS (
    SELECT seller_id, avg(review_score) AS score
    FROM seller_orders JOIN order_reviews USING (order_id)
    GROUP BY ALL
),
cards AS (
    SELECT seller_id, seller_state,
        count(order_id) AS total_orders,
        coalesce(sum(sales), 0)::DECIMAL(20, 2) AS total_sales,
        count(*) FILTER (order_status = 'delivered') AS delivered_orders,
        count(*) FILTER (
            order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date
        ) AS late_orders,
        min(score) AS avg_review_score
    FROM (SELECT DISTINCT * FROM sellers)
    LEFT JOIN scores USING (seller_id)
    LEFT JOIN seller_orders USING (seller_id)
    LEFT JOIN (SELECT DISTINCT * FROM market_orders) USING (order_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY total_sales DESC) AS sales_rank FROM cards
