SELECT order_id, customer_id,
    order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
    floor(
        date_sub('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 864e8
    )::INTEGER AS delivery_delay_days
FROM market_orders
WHERE order_status = 'delivered' AND delivery_delay_days <= 0
