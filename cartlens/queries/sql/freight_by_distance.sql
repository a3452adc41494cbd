WITH centres AS (SELECT zip_code_prefix, radians(lat) AS lat, radians(lng) AS lng FROM ${zip_centres}),
shipments AS (
    SELECT freight_value, days,
           2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2
                                + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2)) AS km
    FROM ${clean_order_items}
    JOIN ${timed_orders} USING (order_id)
    JOIN order_customers USING (customer_id)
    JOIN sellers USING (seller_id)
    LEFT JOIN centres AS a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN centres AS b ON b.zip_code_prefix = customer_zip_code_prefix
)
SELECT coalesce(floor(km / 250) * 250, -1)::INT AS band_km, count(*) AS item_count, avg(km) AS avg_km,
       avg(freight_value) AS avg_freight, avg(days) AS avg_delivery_days
FROM shipments GROUP BY ALL
