WITH buyers AS (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS latest,
           count(*) AS frequency, sum(price) AS monetary
    FROM ${build_master_table} GROUP BY ALL
)
SELECT * FROM ${scored_buyers}
