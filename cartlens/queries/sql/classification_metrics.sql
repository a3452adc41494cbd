WITH predicted AS (
    SELECT churn = 1 AS actual,
           coalesce(price * 100 < median((price * 100)::DOUBLE) OVER ()
                    AND order_year < max(order_year) OVER (), false) AS guess
    FROM ${model_frame} WHERE churn IS NOT NULL
), counts AS (
    SELECT count(*) FILTER (actual AND guess) AS tp, count(*) FILTER (NOT actual AND guess) AS fp,
           count(*) FILTER (actual AND NOT guess) AS fn, count(*) FILTER (NOT (actual OR guess)) AS tn
    FROM predicted
)
SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc
FROM counts
