SELECT customer_unique_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(price)::DECIMAL(28, 2) AS monetary, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM ${distinct_customer_lines} GROUP BY ALL
