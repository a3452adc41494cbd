SELECT *, 100 * (revenue::DOUBLE / nullif(lag(revenue) OVER (ORDER BY order_year), 0) - 1) AS growth_pct
FROM (SELECT order_year, sum(price)::DECIMAL(28, 2) AS revenue, count(DISTINCT order_id) AS order_count
      FROM ${study_master_table} WHERE order_year IS NOT NULL GROUP BY ALL)
