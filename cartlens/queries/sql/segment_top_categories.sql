WITH sales AS (
    SELECT segment, customer_state, product_category_name_english AS category,
           sum(price)::DECIMAL(28, 2) AS revenue, count(DISTINCT customer_unique_id) AS people
    FROM ${build_master_table} JOIN ${rfm_segments} USING (customer_unique_id)
    WHERE customer_state IS NOT NULL GROUP BY ALL
)
SELECT segment, customer_state,
       row_number() OVER (market ORDER BY revenue DESC, category)::INT AS position,
       category, revenue, people,
       100 * revenue::DOUBLE / nullif(sum(revenue) OVER market, 0) AS share_pct
FROM sales WINDOW market AS (PARTITION BY segment, customer_state) QUALIFY position <= 3
