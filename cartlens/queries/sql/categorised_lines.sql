SELECT * EXCLUDE (english), coalesce(english, 'Unknown') AS category
FROM ${clean_orders}
JOIN ${clean_order_items} USING (order_id)
LEFT JOIN ${english_categories} USING (product_id)
