WITH lines AS (
    SELECT *, order_purchase_timestamp > max(order_purchase_timestamp) OVER () - INTERVAL 90 DAY AS is_recent
    FROM ${study_master_table}
    WHERE order_purchase_timestamp IS NOT NULL
),
names AS (
    SELECT ['order_year', 'delivery_time', 'payment_value', 'payment_installments', 'price', 'freight_value',
            'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm',
            'review_score'] AS numbers,
           ['order_status', 'payment_type', 'customer_state', 'seller_state',
            'product_category_name'] AS categories
),
cells(feature, is_recent, number, category) AS (
    SELECT unnest(numbers), is_recent,
           unnest([order_year, delivery_time, payment_value, payment_installments, price, freight_value,
                   product_weight_g, product_length_cm, product_height_cm, product_width_cm, review_score]),
           NULL
    FROM lines, names
    UNION ALL
    SELECT unnest(categories), is_recent, NULL,
           unnest([order_status, payment_type, customer_state, seller_state, product_category_name])
    FROM lines, names
),
counts AS (
    SELECT feature, number, category, number IS NOT NULL OR category IS NOT NULL AS filled,
           count(*) FILTER (NOT is_recent) AS earlier, count(*) FILTER (is_recent) AS recent
    FROM cells GROUP BY feature, number, category
),
gaps AS (
    SELECT *, sum(earlier) OVER so_far / nullif(sum(earlier) OVER whole, 0)
              - sum(recent) OVER so_far / nullif(sum(recent) OVER whole, 0) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY feature, filled),
           so_far AS (PARTITION BY feature, filled, category ORDER BY number)
),
features AS (SELECT unnest(numbers || categories) AS feature, feature IN categories AS is_category FROM names)
SELECT feature,
       coalesce(sum(earlier) FILTER (filled), 0)::BIGINT AS earlier_values,
       coalesce(sum(recent) FILTER (filled), 0)::BIGINT AS recent_values,
       coalesce(sum(earlier) FILTER (NOT filled), 0)::BIGINT AS earlier_nulls,
       coalesce(sum(recent) FILTER (NOT filled), 0)::BIGINT AS recent_nulls,
       if(is_category, sum(abs(gap)) FILTER (filled) / 2, max(abs(gap)) FILTER (filled)) AS distance,
       if(is_category, coalesce(sum(recent) FILTER (filled AND earlier = 0), 0), NULL)::BIGINT AS unseen_rows
FROM features LEFT JOIN gaps USING (feature)
GROUP BY feature, is_category
