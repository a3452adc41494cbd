WITH joined AS (
    SELECT *
    FROM ${approved_order_rows}
    JOIN ${ordinary_item_rows} USING (order_id)
    JOIN ${study_payment_rows} USING (order_id)
    JOIN order_customers USING (customer_id)
    JOIN ${impute_products} USING (product_id)
    JOIN sellers USING (seller_id)
    LEFT JOIN ${clean_reviews} USING (order_id)
)
SELECT lines.* REPLACE (total_order_value::DECIMAL(19, 2) AS total_order_value),
       (segment = 'Churned')::INT AS churn
FROM ${line_features} AS lines LEFT JOIN ${customer_recommendations} USING (customer_unique_id)
