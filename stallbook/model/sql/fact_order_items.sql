SELECT order_items.*, product_category_name, product_category_name_english
FROM order_items
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
