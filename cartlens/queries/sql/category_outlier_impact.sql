WITH priced AS (
    SELECT coalesce(english, 'Unknown') AS category, price, (price * 100)::DOUBLE AS cents,
           price NOT BETWEEN lower_bound AND upper_bound AS outside_global
    FROM ${price_bounds}, order_items LEFT JOIN ${english_categories} USING (product_id)
    WHERE price IS NOT NULL
), own AS (
    SELECT category, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM priced GROUP BY category
)
SELECT category, count(*) AS item_rows, sum(price)::DECIMAL(28, 2) AS revenue,
       count(*) FILTER (outside_global) AS global_dropped_rows,
       sum(if(outside_global, price, 0))::DECIMAL(28, 2) AS global_dropped_revenue,
       low / 100 AS own_lower, high / 100 AS own_upper,
       count(*) FILTER (cents NOT BETWEEN low AND high) AS own_dropped_rows,
       sum(if(cents BETWEEN low AND high, 0, price))::DECIMAL(28, 2) AS own_dropped_revenue
FROM priced JOIN own USING (category) GROUP BY ALL
