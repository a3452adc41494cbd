WITH identified AS (
    SELECT order_id, customer_unique_id, epoch(order_purchase_timestamp) AS bought,
           customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AS placed
    FROM ${clean_orders} LEFT JOIN order_customers USING (customer_id)
)
SELECT order_id, customer_unique_id, if(placed, row_number() OVER history, NULL) AS order_number,
       if(placed, floor((bought - lag(bought) OVER history) / 86400), NULL)::BIGINT AS days_since_previous
FROM identified WINDOW history AS (PARTITION BY customer_unique_id, placed ORDER BY bought, order_id)
