WITH amounts AS (SELECT payment_value AS amount FROM order_payments)
SELECT DISTINCT payments.* FROM ${usable_payment_rows} AS payments, ${interquartile_bounds}
WHERE payment_value BETWEEN lower_bound AND upper_bound
