SELECT dimension, leader, sum(price)::DECIMAL(28, 2) AS revenue
FROM ${build_master_table}
UNPIVOT (leader FOR dimension IN (
    customer_state, customer_city, product_category_name_english, product_id, seller_id))
GROUP BY dimension, leader
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY sum(price) DESC, leader) = 1
