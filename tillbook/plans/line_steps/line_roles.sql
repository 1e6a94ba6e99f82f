SELECT order_id, order_detail_id, sku, product_name, role,
       EXISTS (SELECT 1 FROM parsed_lines b
               WHERE b.role = 'bundle' AND b.order_detail_id = l.parent_order_detail_id)
           AS is_component
FROM parsed_lines l
