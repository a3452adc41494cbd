WITH sold AS (
    SELECT category, date_trunc('month', order_purchase_timestamp) AS month, price
    FROM ${categorised_lines} WHERE order_purchase_timestamp IS NOT NULL
), calendar AS (
    SELECT *
    FROM (SELECT DISTINCT category FROM sold),
         (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM sold)
)
SELECT category, strftime(month, '%Y-%m') AS year_month, count(price) AS units,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
       avg(count(price)) OVER (series ROWS 2 PRECEDING) AS units_avg_3m,
       lag(count(price), 12) OVER series AS units_year_before
FROM calendar LEFT JOIN sold USING (category, month)
GROUP BY category, month WINDOW series AS (PARTITION BY category ORDER BY month)
