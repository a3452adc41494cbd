SELECT payment_type, count(*) AS payment_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ${study_payment_rows} WHERE payment_type IS NOT NULL GROUP BY payment_type
