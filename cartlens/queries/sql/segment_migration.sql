WITH earlier AS (
    WITH buyers AS (
        SELECT customer_unique_id, max(order_purchase_timestamp) AS latest,
               count(*) AS frequency, sum(price) AS monetary
        FROM (SELECT * FROM ${build_master_table}
              QUALIFY order_purchase_timestamp <= max(order_purchase_timestamp) OVER () - INTERVAL 90 DAY)
        GROUP BY ALL
    )
    SELECT * FROM ${scored_buyers}
), moves AS (
    SELECT coalesce(earlier.segment, 'New') AS segment_before, latest.segment AS segment_now,
           count(*) AS people
    FROM ${rfm_segments} AS latest LEFT JOIN earlier USING (customer_unique_id) GROUP BY ALL
)
SELECT *, 100 * people / sum(people) OVER (PARTITION BY segment_before) AS share_pct FROM moves
