SELECT DISTINCT * FROM ${ordinary_item_rows}
