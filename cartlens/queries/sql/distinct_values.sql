SELECT 'order_status' AS column_name, order_status AS value, count(*) AS row_count
FROM shop_orders GROUP BY order_status
UNION ALL
SELECT 'review_comment_title', review_comment_title, count(*)
FROM order_reviews GROUP BY review_comment_title
