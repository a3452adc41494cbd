SELECT coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_revenue, avg(price) AS avg_line_price,
       count(DISTINCT order_id) AS total_orders
FROM ${customer_lines}
