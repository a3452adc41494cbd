WITH bills AS (
    SELECT order_id, count(*) AS n, sum(coalesce(price, 0)) + sum(coalesce(freight_value, 0)) AS total,
           bool_or(price IS NULL OR freight_value IS NULL) AS gaps
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL
), receipts AS (
    SELECT order_id, count(*) AS n, sum(payment_value) AS total, bool_or(payment_value IS NULL) AS gaps
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY ALL
)
SELECT order_id, coalesce(bills.n, 0) AS item_count, coalesce(receipts.n, 0) AS payment_count,
       coalesce(bills.total, 0)::DECIMAL(28, 2) AS billed,
       coalesce(receipts.total, 0)::DECIMAL(28, 2) AS paid,
       (paid - billed)::DECIMAL(28, 2) AS difference,
       CASE WHEN item_count = 0 THEN 'no_items' WHEN payment_count = 0 THEN 'no_payments'
            WHEN bills.gaps OR receipts.gaps THEN 'incomplete' WHEN difference > 0 THEN 'overpaid'
            WHEN difference < 0 THEN 'underpaid' ELSE 'settled' END AS verdict
FROM bills FULL JOIN receipts USING (order_id)
