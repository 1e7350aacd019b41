WITH places AS (
    SELECT city, state, radians(median(lat)) AS lat, radians(median(lng)) AS lng
    FROM (
        SELECT DISTINCT lower(trim(strip_accents(geolocation_city))) AS city,
            geolocation_state AS state, geolocation_lat AS lat, geolocation_lng AS lng
        FROM geolocations
        WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
    )
    GROUP BY ALL
),
shipments AS (
    SELECT order_id, seller_id, count(*) AS units,
        coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight
    FROM order_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, seller_id,
    2 * 6371 * asin(sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2
    )) AS distance_km,
    units, freight,
    date_sub('day', order_purchase_timestamp, order_delivered_customer_date)::INT AS delivery_days
FROM shipments
JOIN (SELECT DISTINCT * FROM market_orders) USING (order_id)
LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM sellers) USING (seller_id)
LEFT JOIN places a ON a.city = lower(trim(strip_accents(seller_city))) AND a.state = seller_state
LEFT JOIN places b ON b.city = lower(trim(strip_accents(customer_city))) AND b.state = customer_state
