WITH catalog AS (
    SELECT product_id, product_category_name, product_category_name_english AS product_category
    FROM products LEFT JOIN category_translation USING (product_category_name)
),
purchases AS (
    SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp AS bought
    FROM market_orders JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
),
categories AS (
    SELECT sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS revenue,
        100 * revenue / nullif(sum(revenue) OVER (), 0) AS share
    FROM order_items JOIN catalog USING (product_id)
    GROUP BY product_category
),
states AS (
    SELECT coalesce(sum(price + freight_value), 0) AS revenue,
        100 * revenue / nullif(sum(revenue) OVER (), 0) AS share
    FROM order_items JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
    GROUP BY customer_state
),
buyers AS (
    SELECT first(order_id ORDER BY bought, order_id) AS order_id, if(count(*) > 1, 100, 0) AS returned
    FROM purchases
    GROUP BY person
),
scored_buyers AS (
    SELECT order_id, returned, min(review_score) AS score
    FROM buyers JOIN order_reviews USING (order_id)
    GROUP BY ALL
),
paid_orders AS (
    SELECT order_id,
        if(order_status = 'delivered', 100, 0) AS delivered,
        bool_or(payment_type = 'credit_card') AS by_card,
        bool_or(payment_installments > 1) AS in_installments
    FROM market_orders JOIN order_payments USING (order_id)
    GROUP BY ALL
)
SELECT * FROM (VALUES
    ('category_concentration', 'leading_categories_pct',
        (SELECT sum(share) FROM (FROM categories ORDER BY revenue DESC LIMIT 5))),
    ('category_concentration', 'largest_category_pct', (SELECT max_by(share, revenue) FROM categories)),
    ('repeat_rate', 'one_time_buyers_pct', (SELECT avg(100 - returned) FROM buyers)),
    ('repeat_rate', 'repeat_buyers_pct', (SELECT avg(returned) FROM buyers)),
    ('completion_by_payment', 'credit_card_pct', (SELECT avg(delivered) FROM paid_orders WHERE by_card)),
    ('completion_by_payment', 'installments_pct',
        (SELECT avg(delivered) FROM paid_orders WHERE in_installments)),
    ('state_concentration', 'leading_states_pct',
        (SELECT sum(share) FROM (FROM states ORDER BY revenue DESC LIMIT 3))),
    ('state_concentration', 'states_under_one_pct', (SELECT count(*) FROM states WHERE share < 1)),
    ('repeat_rate_by_review', 'after_five_stars_pct',
        (SELECT avg(returned) FROM scored_buyers WHERE score >= 5)),
    ('repeat_rate_by_review', 'after_three_or_less_pct',
        (SELECT avg(returned) FROM scored_buyers WHERE score <= 3))
) AS findings (finding, metric, value)
