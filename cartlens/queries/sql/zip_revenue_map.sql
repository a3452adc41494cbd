SELECT customer_zip_code_prefix AS zip_code_prefix, lat, lng, sum(price)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_unique_id) AS people
FROM ${distinct_customer_lines}
LEFT JOIN ${zip_centres} AS centres ON customer_zip_code_prefix = centres.zip_code_prefix
WHERE customer_zip_code_prefix IS NOT NULL GROUP BY ALL
