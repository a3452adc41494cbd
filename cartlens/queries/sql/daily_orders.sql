SELECT order_purchase_timestamp::DATE AS purchase_day, count(*) AS order_count,
       count(order_approved_at) AS approved_count,
       count(*) FILTER (order_status = 'delivered') AS delivered_count,
       count(*) FILTER (order_status = 'canceled') AS canceled_count
FROM (SELECT DISTINCT * FROM ${parsed_orders}) WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
