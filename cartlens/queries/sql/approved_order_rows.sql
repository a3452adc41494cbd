SELECT * FROM ${parsed_orders} WHERE order_approved_at IS NOT NULL
