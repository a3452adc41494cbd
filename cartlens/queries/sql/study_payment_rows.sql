WITH amounts AS (SELECT payment_value AS amount FROM ${usable_payment_rows})
SELECT payments.* FROM ${usable_payment_rows} AS payments, ${interquartile_bounds}
WHERE payment_value BETWEEN lower_bound AND upper_bound
