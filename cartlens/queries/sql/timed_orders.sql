SELECT *,
       floor((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400) AS days,
       order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
FROM ${clean_orders}
