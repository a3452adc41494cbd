WITH RECURSIVE remaining(round_no, price, low, high) AS (
    SELECT 0, price, '-inf'::DOUBLE, 'inf'::DOUBLE FROM order_items WHERE price IS NOT NULL
    UNION ALL
    SELECT round_no + 1, price, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    FROM (SELECT *, quantile_cont((price * 100)::DOUBLE, 0.25) OVER () AS q1,
                    quantile_cont((price * 100)::DOUBLE, 0.75) OVER () AS q3
          FROM (SELECT *, price * 100 BETWEEN low AND high AS kept FROM remaining
                QUALIFY round_no = 0 OR NOT bool_and(kept) OVER ())
          WHERE kept)
)
SELECT round_no, count(*) AS rows_in, low / 100 AS lower_bound, high / 100 AS upper_bound,
       count(*) FILTER (price * 100 NOT BETWEEN low AND high) AS rows_removed,
       sum(if(price * 100 BETWEEN low AND high, price, 0))::DECIMAL(28, 2) AS revenue_kept
FROM remaining WHERE round_no > 0 GROUP BY ALL
