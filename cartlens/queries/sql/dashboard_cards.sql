SELECT coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_revenue, count(*) AS total_rows,
       count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT customer_unique_id) AS distinct_people, avg(price) AS avg_line_price,
       avg(total_order_value) AS avg_order_value, avg(delivery_time) AS avg_delivery_days
FROM ${build_master_table}
