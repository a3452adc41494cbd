SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT *, try_cast(value AS DOUBLE) AS x FROM ${export_cells} WHERE data_type <> 'string')
GROUP BY ALL
