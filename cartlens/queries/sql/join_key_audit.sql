WITH keys(table_name, key_name, key) AS (
    SELECT 'shop_orders', 'order', order_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order', order_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order', order_id FROM order_reviews
    UNION ALL SELECT 'shop_orders', 'customer', customer_id FROM shop_orders
    UNION ALL SELECT 'order_customers', 'customer', customer_id FROM order_customers
    UNION ALL SELECT 'order_items', 'product', product_id FROM order_items
    UNION ALL SELECT 'products', 'product', product_id FROM products
    UNION ALL SELECT 'order_items', 'seller', seller_id FROM order_items
    UNION ALL SELECT 'sellers', 'seller', seller_id FROM sellers
    UNION ALL SELECT 'products', 'category', product_category_name FROM products
    UNION ALL SELECT 'category_translation', 'category', product_category_name
              FROM category_translation
), links(from_table, to_table, key_name) AS (
    VALUES ('shop_orders', 'order_items', 'order'), ('order_items', 'shop_orders', 'order'),
           ('shop_orders', 'order_payments', 'order'), ('order_payments', 'shop_orders', 'order'),
           ('shop_orders', 'order_reviews', 'order'), ('order_reviews', 'shop_orders', 'order'),
           ('shop_orders', 'order_customers', 'customer'), ('order_items', 'products', 'product'),
           ('order_items', 'sellers', 'seller'), ('products', 'category_translation', 'category')
), targets AS (
    SELECT table_name AS to_table, key_name, key, count(*) AS matches FROM keys GROUP BY ALL
)
SELECT from_table, to_table, count(*) AS from_rows, count(*) - count(key) AS null_key_rows,
       count(key) FILTER (matches IS NULL) AS unmatched_rows,
       count(DISTINCT key) FILTER (matches IS NULL) AS unmatched_keys,
       count(*) FILTER (matches > 1) AS multiplied_rows,
       coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM links
JOIN (SELECT table_name AS from_table, key_name, key FROM keys) USING (from_table, key_name)
LEFT JOIN targets USING (to_table, key_name, key)
GROUP BY ALL
