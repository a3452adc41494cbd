-- Scores for the enclosing statement's buyers(customer_unique_id, latest, frequency, monetary).
WITH measured AS (
    SELECT customer_unique_id,
           floor((epoch(max(latest) OVER ()) - epoch(latest)) / 86400)::BIGINT AS recency,
           frequency, monetary::DECIMAL(28, 2) AS monetary
    FROM buyers WHERE latest IS NOT NULL
), ranked AS (
    SELECT *, greatest(count(*) OVER () - 1, 1) AS steps,
           rank() OVER (ORDER BY recency) - 1 AS r,
           rank() OVER (ORDER BY frequency, customer_unique_id) - 1 AS f,
           rank() OVER (ORDER BY monetary) - 1 AS m
    FROM measured
)
SELECT customer_unique_id, recency, frequency, monetary,
       6 - greatest(1, ceil(5 * r / steps))::INT AS recency_score,
       greatest(1, ceil(5 * f / steps))::INT AS frequency_score,
       greatest(1, ceil(5 * m / steps))::INT AS monetary_score,
       recency_score + frequency_score + monetary_score AS rfm_score,
       CASE WHEN rfm_score >= 12 THEN 'Premium' WHEN rfm_score >= 9 THEN 'Regular'
            WHEN rfm_score >= 6 THEN 'Needs Attention' ELSE 'Churned' END AS segment,
       recency / nullif(max(recency) OVER (), 0) AS churn_probability
FROM ranked
