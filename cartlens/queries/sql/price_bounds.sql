WITH amounts AS (SELECT price AS amount FROM order_items)
SELECT * FROM ${interquartile_bounds}
