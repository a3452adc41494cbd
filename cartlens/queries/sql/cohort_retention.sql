WITH dated AS (
    SELECT customer_unique_id, order_purchase_timestamp AS bought,
           min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_bought
    FROM ${customer_orders} WHERE order_purchase_timestamp IS NOT NULL
), cells AS (
    SELECT strftime(first_bought, '%Y-%m') AS cohort_month,
           date_diff('month', first_bought, bought)::INT AS months_since,
           count(*) AS order_count, count(DISTINCT customer_unique_id) AS active_people
    FROM dated GROUP BY ALL
)
SELECT *, first(active_people) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_people,
       100 * active_people / cohort_people AS retention_pct
FROM cells
