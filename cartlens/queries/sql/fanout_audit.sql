WITH master AS ${build_master_table},
per_order AS (
    SELECT order_id, count(DISTINCT payment_sequential) AS payment_count,
           count(DISTINCT review_id) AS review_count, count(*) AS n, sum(price) AS reported
    FROM master GROUP BY ALL
), once AS (
    SELECT order_id, count(*) AS items, sum(price) AS actual
    FROM (SELECT DISTINCT order_id, order_item_id, price FROM master) GROUP BY ALL
)
SELECT payment_count, review_count, count(*) AS order_count, sum(n)::BIGINT AS master_rows,
       sum(items)::BIGINT AS item_count, sum(reported)::DECIMAL(28, 2) AS reported_revenue,
       sum(actual)::DECIMAL(28, 2) AS item_revenue,
       sum(reported - actual)::DECIMAL(28, 2) AS overstated
FROM per_order JOIN once USING (order_id) GROUP BY ALL
