SELECT customer_state, count(*) AS order_count,
       100 * count(*) FILTER (order_status = 'delivered') / count(*) AS delivered_pct,
       avg(days) AS avg_days, median(days) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       100 * avg((delay > 0)::INT) AS late_pct
FROM ${timed_orders} JOIN order_customers USING (customer_id)
WHERE customer_state IS NOT NULL GROUP BY ALL
