SELECT DISTINCT * FROM ${customer_lines}
