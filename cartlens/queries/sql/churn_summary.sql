SELECT count(*) FILTER (segment = 'Premium') AS premium,
       count(*) FILTER (segment = 'Regular') AS regular,
       count(*) FILTER (segment = 'Needs Attention') AS needs_attention,
       count(*) FILTER (segment = 'Churned') AS churned,
       avg(churn_probability) AS avg_churn_probability
FROM ${customer_recommendations}
