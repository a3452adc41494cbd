WITH frame AS ${model_frame},
predicted(task, actual, guess) AS (
    SELECT 'sales', total_order_value::DOUBLE, price::DOUBLE FROM frame
    UNION ALL SELECT 'demand', order_month, avg(order_month) OVER (PARTITION BY order_year) FROM frame
    UNION ALL SELECT unnest(['sales', 'demand']), NULL, NULL
)
SELECT task, count(actual) AS row_count, avg(abs(actual - guess)) AS mae,
       sqrt(avg((actual - guess) ** 2)) AS rmse,
       1 - avg((actual - guess) ** 2) / nullif(var_pop(actual), 0) AS r2
FROM predicted GROUP BY ALL
