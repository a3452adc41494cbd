WITH corrected AS (
    WITH buyers AS (
        SELECT customer_unique_id, max(order_purchase_timestamp) AS latest,
               count(DISTINCT order_id) AS frequency, sum(price) AS monetary
        FROM ${distinct_customer_lines} GROUP BY ALL
    )
    SELECT customer_unique_id, recency, frequency, monetary, rfm_score, segment FROM ${scored_buyers}
)
SELECT corrected.*, published.segment AS published_segment,
       corrected.segment IS DISTINCT FROM published.segment AS differs
FROM corrected LEFT JOIN ${rfm_segments} AS published USING (customer_unique_id)
