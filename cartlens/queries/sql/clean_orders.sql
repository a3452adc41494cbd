SELECT DISTINCT * FROM ${approved_order_rows}
