WITH master AS ${study_master_table},
totals AS (
    SELECT count(*) AS total_rows, coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_revenue,
           count(*) FILTER (order_status = 'delivered') AS delivered_rows,
           avg(delivery_time) AS avg_delivery_days
    FROM master
), best_state AS (
    SELECT customer_state AS top_state, sum(price)::DECIMAL(28, 2) AS top_state_revenue
    FROM master WHERE customer_state IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
), best_category AS (
    SELECT product_category_name AS top_category, sum(price)::DECIMAL(28, 2) AS top_category_revenue
    FROM master GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
)
SELECT total_rows, total_revenue, best_state.*,
       100 * top_state_revenue::DOUBLE / nullif(total_revenue, 0) AS top_state_share_pct,
       best_category.*, delivered_rows,
       100 * delivered_rows / nullif(total_rows, 0) AS delivery_success_pct, avg_delivery_days
FROM totals LEFT JOIN best_state ON true LEFT JOIN best_category ON true
