SELECT items.*, coalesce(product_category_name_english, 'Unknown') AS category
FROM ${ordinary_item_rows} AS items
JOIN ${impute_products} USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
