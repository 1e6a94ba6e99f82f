SELECT order_id, e.order_detail_id, e.product_type
FROM (SELECT order_id, unnest(line_list) AS e FROM parsed_orders)
