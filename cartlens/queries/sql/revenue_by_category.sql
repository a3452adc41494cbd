SELECT *, 100 * revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS share_pct,
       row_number() OVER (ORDER BY revenue DESC, category)::INT AS position
FROM (SELECT category, sum(price)::DECIMAL(28, 2) AS revenue FROM ${product_lines} GROUP BY ALL)
