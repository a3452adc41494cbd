SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST)::INT - 1 AS code,
       value, count(*) AS row_count
FROM ${model_frame}
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    order_status, payment_type, customer_state, seller_state, product_category_name))
GROUP BY column_name, value
