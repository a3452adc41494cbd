WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ${ordinary_item_rows}),
cells AS (
    SELECT row_id, unnest(['price', 'freight_value', 'order_item_id']) AS name,
           unnest([price::DOUBLE, freight_value::DOUBLE, order_item_id::DOUBLE]) AS x
    FROM numbered
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_rows,
       nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (row_id) GROUP BY ALL
