WITH counts AS (
    SELECT 'customer_id' AS basis, count(*) AS n FROM ${approved_order_rows} GROUP BY customer_id
    UNION ALL
    SELECT 'customer_unique_id', count(*)
    FROM ${approved_order_rows} JOIN order_customers USING (customer_id) GROUP BY customer_unique_id
), ranges AS (
    SELECT basis, min(n) - if(min(n) = max(n), 0.5, 0) AS low,
           greatest(max(n) - min(n), 1) * 0.1 AS width
    FROM counts GROUP BY basis
), bins AS (
    SELECT basis, bin::INT AS bin, low + (bin - 1) * width AS left_edge, low + bin * width AS right_edge
    FROM ranges, generate_series(1, 10) AS numbers(bin)
)
SELECT basis, bin, left_edge::DOUBLE AS lower_edge, right_edge::DOUBLE AS upper_edge,
       count(*) FILTER (n >= left_edge AND (n < right_edge OR bin = 10)) AS customer_count
FROM bins JOIN counts USING (basis) GROUP BY ALL
