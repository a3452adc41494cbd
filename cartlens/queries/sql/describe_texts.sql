WITH frequencies AS (
    SELECT table_name, column_name, value, count(value) AS n FROM ${export_cells}
    WHERE table_name IN ('shop_orders', 'category_translation') GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS value_count, count(value) AS distinct_count,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM frequencies GROUP BY ALL
