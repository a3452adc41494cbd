SELECT *, payment_value IS NOT DISTINCT FROM 0 AS is_zero,
       payment_type IS NOT DISTINCT FROM 'not_defined' AS is_undefined,
       is_zero AND is_undefined AS unusable
FROM order_payments WHERE payment_value = 0 OR payment_type = 'not_defined'
