WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM order_items)
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS position,
       b.product_id AS suggested_product_id, count(*) AS shared_orders,
       count(*) / a.baskets AS confidence,
       confidence / (b.baskets / (SELECT count(DISTINCT order_id) FROM order_items)) AS lift
FROM contents AS a JOIN contents AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, a.baskets, b.product_id, b.baskets
HAVING count(*) >= 2 QUALIFY position <= 3
