SELECT churn, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ${model_frame} WHERE churn IS NOT NULL GROUP BY churn
