WITH times AS (
    SELECT table_name, column_name, value,
           try_strptime(regexp_extract(value, '\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z'),
                        '%Y-%m-%d %H:%M:%S') AS parsed
    FROM ${export_cells} WHERE regexp_matches(column_name, '_(timestamp|at|date)\z')
)
SELECT table_name, column_name, count(*) - count(value) AS missing_rows,
       count(parsed) AS readable_rows, count(value) - count(parsed) AS unreadable_rows,
       min(parsed) AS earliest, max(parsed) AS latest, count(value) = count(parsed) AS passed
FROM times GROUP BY ALL
