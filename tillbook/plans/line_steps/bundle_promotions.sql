SELECT order_id, order_detail_id, generate_subscripts(merged_promotions, 1)::INT AS position,
       unnest(merged_promotions, recursive := true)
FROM rewritten_lines
WHERE role = 'bundle'
