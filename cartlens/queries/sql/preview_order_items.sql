SELECT row_number() OVER (ORDER BY order_id, order_item_id)::INT AS position, *
FROM order_items QUALIFY position <= 10
