SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS position,
       row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS category_position,
       100 * (sum(revenue) OVER (ORDER BY revenue DESC, product_id))::DOUBLE
           / nullif(sum(revenue) OVER (), 0) AS cumulative_share_pct
FROM (SELECT product_id, category, count(*) AS units, sum(price)::DECIMAL(28, 2) AS revenue
      FROM ${categorised_lines} GROUP BY ALL)
