SELECT DISTINCT payments.*, customer_id, order_purchase_timestamp
FROM ${usable_payment_rows} AS payments JOIN ${clean_orders} USING (order_id)
