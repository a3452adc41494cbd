SELECT *, 100 * order_count / sum(order_count) OVER () AS share_pct,
       row_number() OVER (ORDER BY order_count DESC, order_status)::INT AS position
FROM (SELECT order_status, count(*) AS order_count
      FROM ${approved_order_rows} WHERE order_status IS NOT NULL GROUP BY ALL)
