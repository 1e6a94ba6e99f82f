SELECT order_id, count(*) AS items_qty, count(*) FILTER (contains(product_type, 'Food')) AS food_qty
FROM embedded_order_lines
GROUP BY order_id
