SELECT CASE WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
            WHEN delay IS NULL THEN 'no_estimate' WHEN delay <= 0 THEN 'on_time'
            WHEN delay <= 7 THEN 'late' ELSE 'very_late' END AS lateness,
       count(*) AS review_count, avg(review_score) AS avg_score,
       100 * avg((review_score <= 2)::INT) AS low_score_pct,
       100 * count(review_comment_message) / count(*) AS commented_pct
FROM order_reviews JOIN ${timed_orders} USING (order_id) GROUP BY ALL
