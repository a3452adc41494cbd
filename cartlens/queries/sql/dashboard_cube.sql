SELECT grouping(order_year) = 0 AS by_year, grouping(customer_state) = 0 AS by_state,
       grouping(product_category_name_english) = 0 AS by_category,
       order_year, customer_state, product_category_name_english AS category,
       sum(price)::DECIMAL(28, 2) AS revenue, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT customer_unique_id) AS distinct_people, avg(delivery_time) AS avg_delivery_days
FROM ${build_master_table}
GROUP BY CUBE (order_year, customer_state, product_category_name_english) HAVING count(*) > 0
