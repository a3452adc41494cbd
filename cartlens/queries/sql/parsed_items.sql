SELECT * REPLACE (
    try_strptime(
        regexp_extract(shipping_limit_date, '\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z'),
        '%Y-%m-%d %H:%M:%S') AS shipping_limit_date)
FROM order_items
