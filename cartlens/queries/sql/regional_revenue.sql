SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, customer_state,
       count(*) AS item_count, sum(price)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight
FROM ${distinct_customer_lines}
WHERE order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL GROUP BY ALL
