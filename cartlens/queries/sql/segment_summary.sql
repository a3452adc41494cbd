SELECT segment, count(*) AS people, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       sum(monetary)::DECIMAL(28, 2) AS revenue, avg(recency) AS avg_recency,
       avg(frequency) AS avg_frequency, avg(churn_probability) AS avg_churn_probability
FROM ${rfm_segments} GROUP BY segment
