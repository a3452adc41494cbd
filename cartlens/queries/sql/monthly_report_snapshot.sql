WITH master AS ${build_master_table},
charts(dataset, label, amount, sort_key) AS (
    SELECT 'monthly_revenue', order_month::VARCHAR, sum(price), order_month FROM master GROUP BY ALL
    UNION ALL SELECT 'state_revenue', customer_state, sum(price), -sum(price) FROM master GROUP BY ALL
    UNION ALL SELECT 'top_categories', product_category_name_english, sum(price), -sum(price)
              FROM master GROUP BY ALL
    UNION ALL SELECT 'bottom_categories', product_category_name_english, sum(price), sum(price)
              FROM master GROUP BY ALL
    UNION ALL SELECT 'segments', segment, count(*), -count(*) FROM ${rfm_segments} GROUP BY ALL
    UNION ALL SELECT 'payment_types', payment_type, count(*), -count(*)
              FROM ${clean_payments} GROUP BY ALL
)
SELECT '2024-09' AS report_period, dataset, label, amount::DECIMAL(28, 2) AS amount,
       row_number() OVER (PARTITION BY dataset ORDER BY sort_key, label)::INT AS position
FROM charts WHERE label IS NOT NULL QUALIFY position <= 10 OR dataset NOT LIKE '%categories'
