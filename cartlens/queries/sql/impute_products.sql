SELECT * REPLACE (
    coalesce(product_category_name, 'unknown') AS product_category_name,
    coalesce(product_name_lenght, median(product_name_lenght) OVER ()) AS product_name_lenght,
    coalesce(product_description_lenght, median(product_description_lenght) OVER ())
        AS product_description_lenght,
    coalesce(product_photos_qty, median(product_photos_qty) OVER ()) AS product_photos_qty)
FROM products
WHERE product_weight_g + product_length_cm + product_height_cm + product_width_cm IS NOT NULL
