SELECT table_name, column_name, position, data_type, count(*) AS table_rows, table_columns,
       count(value) AS non_null_count, count(*) - count(value) AS null_count
FROM ${export_cells} GROUP BY ALL
