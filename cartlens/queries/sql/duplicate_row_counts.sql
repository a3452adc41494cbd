SELECT table_name, sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows,
       sum(n - 1)::BIGINT AS duplicate_rows, max(n) AS most_copies
FROM (SELECT table_name, fields, count(*) AS n FROM ${export_cells} WHERE position = 1 GROUP BY ALL)
GROUP BY ALL
