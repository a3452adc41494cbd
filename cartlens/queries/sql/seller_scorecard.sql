WITH lines AS (
    SELECT * FROM ${categorised_lines} LEFT JOIN order_customers USING (customer_id)
), ratings AS (
    SELECT seller_id, avg(score) AS rating
    FROM (SELECT DISTINCT seller_id, order_id FROM lines)
    JOIN (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL) USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS people, sum(price)::DECIMAL(28, 2) AS revenue,
       median(price::DOUBLE) AS median_price,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_items,
       max(rating) AS avg_review_score, rank() OVER (ORDER BY sum(price) DESC) AS revenue_rank
FROM lines LEFT JOIN ratings USING (seller_id) GROUP BY seller_id
