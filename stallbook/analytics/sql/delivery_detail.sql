SELECT order_id, order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date,
    date_sub('second', order_estimated_delivery_date, order_delivered_customer_date) AS delay_seconds,
    date_sub('day', order_estimated_delivery_date, order_delivered_customer_date)::INTEGER AS delay_days,
    if(order_delivered_customer_date <= order_estimated_delivery_date, 'On Time', 'Late')
        AS delivery_status
FROM market_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
