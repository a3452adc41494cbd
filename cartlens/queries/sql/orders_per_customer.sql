SELECT customer_unique_id, count(*) AS order_count FROM ${customer_orders} GROUP BY ALL
