-- Every value of the nine exports as text, with its table and column.
WITH tables(table_name, fields) AS (
    SELECT 'shop_orders', to_json(t) FROM shop_orders AS t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items AS t
    UNION ALL SELECT 'order_payments', to_json(t) FROM order_payments AS t
    UNION ALL SELECT 'order_customers', to_json(t) FROM order_customers AS t
    UNION ALL SELECT 'products', to_json(t) FROM products AS t
    UNION ALL SELECT 'sellers', to_json(t) FROM sellers AS t
    UNION ALL SELECT 'order_reviews', to_json(t) FROM order_reviews AS t
    UNION ALL SELECT 'category_translation', to_json(t) FROM category_translation AS t
    UNION ALL SELECT 'geolocation', to_json(t) FROM geolocation AS t
), declared AS (
    SELECT table_name, column_name, ordinal_position::INT AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                          ELSE lower(data_type) END AS data_type,
           count(*) OVER (PARTITION BY table_name)::INT AS table_columns
    FROM information_schema.columns
)
SELECT declared.*, fields, fields ->> column_name AS value FROM tables JOIN declared USING (table_name)
