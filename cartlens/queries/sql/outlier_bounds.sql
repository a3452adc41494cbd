(WITH amounts AS (SELECT price AS amount FROM order_items)
 SELECT 'price' AS measure, * FROM ${rows_around_bounds})
UNION ALL
(WITH amounts AS (SELECT payment_value AS amount FROM order_payments)
 SELECT 'payment_value', * FROM ${rows_around_bounds})
UNION ALL
(WITH amounts AS (SELECT payment_value AS amount FROM ${usable_payment_rows})
 SELECT 'defined_payment_value', * FROM ${rows_around_bounds})
