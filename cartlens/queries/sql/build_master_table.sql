WITH reviews AS (
    SELECT * REPLACE (coalesce(review_comment_title, 'No Title') AS review_comment_title,
                      coalesce(review_comment_message, 'No Comment') AS review_comment_message)
    FROM order_reviews
), joined AS (
    SELECT *
    FROM ${clean_orders}
    JOIN ${clean_order_items} USING (order_id)
    JOIN ${clean_payments} USING (order_id)
    JOIN order_customers USING (customer_id)
    JOIN ${translate_categories} USING (product_id)
    JOIN sellers USING (seller_id)
    LEFT JOIN reviews USING (order_id)
)
SELECT * REPLACE (total_order_value::DECIMAL(19, 2) AS total_order_value) FROM ${line_features}
