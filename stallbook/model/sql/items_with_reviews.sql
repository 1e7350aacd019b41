SELECT order_items.*, product_category_name, product_category_name_english,
    (price + freight_value * order_item_id)::DECIMAL(20, 2) AS total_order_value,
    review_score
FROM order_items
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN order_reviews USING (order_id)
