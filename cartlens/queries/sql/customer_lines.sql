SELECT *
FROM ${approved_order_rows}
JOIN ${ordinary_item_rows} USING (order_id)
JOIN order_customers USING (customer_id)
