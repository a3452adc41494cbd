-- The exact figures that the sketched buyer counts estimate.
SELECT year_month, customer_state, count(*) AS order_count,
       count(DISTINCT customer_unique_id) AS people
FROM (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS year_month FROM ${customer_orders})
WHERE year_month IS NOT NULL AND customer_state IS NOT NULL
GROUP BY CUBE (year_month, customer_state) HAVING count(*) > 0
