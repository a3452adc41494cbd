SELECT product_id, product_category_name_english AS english
FROM products JOIN category_translation USING (product_category_name)
