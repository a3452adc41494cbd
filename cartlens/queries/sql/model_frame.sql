SELECT order_id, order_item_id, payment_sequential, review_id, order_year,
       coalesce(delivery_time, median(delivery_time) OVER ()) AS delivery_time,
       payment_value, payment_installments, price, freight_value,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       coalesce(review_score, median(review_score) OVER ()) AS review_score,
       order_status, payment_type, customer_state, seller_state, product_category_name,
       churn, total_order_value, order_month
FROM ${study_master_table}
