SELECT * FROM ${clean_orders} JOIN order_customers USING (customer_id)
