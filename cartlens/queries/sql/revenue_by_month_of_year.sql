SELECT order_month, sum(price)::DECIMAL(28, 2) AS revenue
FROM ${build_master_table} WHERE order_month IS NOT NULL GROUP BY ALL
