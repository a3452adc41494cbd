SELECT *, 100 * revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS share_pct,
       row_number() OVER (ORDER BY revenue DESC, customer_state)::INT AS position
FROM (SELECT customer_state, sum(price)::DECIMAL(28, 2) AS revenue
      FROM ${customer_lines} WHERE customer_state IS NOT NULL GROUP BY ALL)
