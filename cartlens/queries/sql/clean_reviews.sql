SELECT review_id, order_id, review_score,
       coalesce(review_comment_title, 'No Title') AS review_comment_title,
       coalesce(review_comment_message, 'No Message') AS review_comment_message,
       try_strptime(
           regexp_extract(COLUMNS('_(timestamp|date)\z'), '\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z'),
           '%Y-%m-%d %H:%M:%S')
FROM order_reviews
