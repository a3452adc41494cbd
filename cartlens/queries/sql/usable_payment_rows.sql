SELECT * FROM order_payments
WHERE payment_type IS DISTINCT FROM 'not_defined' OR payment_value IS DISTINCT FROM 0
