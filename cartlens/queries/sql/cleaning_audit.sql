WITH cleaned(variant, table_name, n) AS (
    SELECT 'refresh', 'shop_orders', count(*) FROM ${clean_orders}
    UNION ALL SELECT 'refresh', 'order_items', count(*) FROM ${clean_order_items}
    UNION ALL SELECT 'refresh', 'order_payments', count(*) FROM ${clean_payments}
    UNION ALL SELECT 'refresh', 'products', count(*) FROM ${translate_categories}
    UNION ALL SELECT 'study', 'shop_orders', count(*) FROM ${approved_order_rows}
    UNION ALL SELECT 'study', 'order_items', count(*) FROM ${ordinary_item_rows}
    UNION ALL SELECT 'study', 'order_payments', count(*) FROM ${study_payment_rows}
    UNION ALL SELECT 'study', 'products', count(*) FROM ${impute_products}
    UNION ALL SELECT 'study', 'geolocation', count(*) FROM ${dedupe_geolocation}
), raw AS (
    SELECT unnest(['refresh', 'study']) AS variant, table_name, total_rows
    FROM ${duplicate_row_counts}
)
SELECT variant, table_name, total_rows AS rows_before, coalesce(n, total_rows) AS rows_after
FROM raw LEFT JOIN cleaned USING (variant, table_name)
WHERE (variant, table_name) <> ('refresh', 'geolocation')
