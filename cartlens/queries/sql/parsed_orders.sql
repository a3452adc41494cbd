-- All order rows, with unreadable times as null.
SELECT order_id, customer_id, order_status,
       try_strptime(
           regexp_extract(COLUMNS('_(timestamp|at|date)\z'), '\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z'),
           '%Y-%m-%d %H:%M:%S')
FROM shop_orders
