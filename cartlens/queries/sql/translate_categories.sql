SELECT products.* REPLACE (
           coalesce(product_category_name_english, 'Unknown') AS product_category_name),
       coalesce(product_category_name_english, 'Unknown') AS product_category_name_english
FROM products FULL JOIN category_translation USING (product_category_name)
