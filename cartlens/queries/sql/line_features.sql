-- The enclosing statement's joined rows with their four derived columns.
SELECT *,
       floor((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400)::BIGINT
           AS delivery_time,
       price::DECIMAL(19, 2) + freight_value AS total_order_value,
       month(order_purchase_timestamp)::INT AS order_month,
       year(order_purchase_timestamp)::INT AS order_year
FROM joined
