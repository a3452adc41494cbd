SELECT *, 100 * (revenue::DOUBLE / nullif(lag(revenue) OVER (ORDER BY year_month), 0) - 1) AS growth_pct
FROM (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
             sum(price)::DECIMAL(28, 2) AS revenue
      FROM ${approved_order_rows} JOIN ${ordinary_item_rows} USING (order_id)
      WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL)
