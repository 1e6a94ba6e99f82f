WITH homes AS (
    SELECT order_detail_id AS parent_order_detail_id, list(order_id) AS parent_orders
    FROM pos_order_details
    GROUP BY ALL
),
tested AS (
    SELECT order_detail_id,
           count(*) OVER (PARTITION BY order_detail_id) > 1 AS repeated_id,
           order_id NOT IN (SELECT order_id FROM pos_orders) AS no_order,
           role = 'modifier' AND parent_orders IS NULL AS no_parent,
           NOT list_contains(parent_orders, order_id) AS parent_in_other_order,
           coalesce(length(sku), 0) < 7 AS no_sku,
           coalesce(quantity, 0) <= 0 AS bad_quantity,
           list_count([discounts, promotions]) > list_count([discount_list, promotion_list])
               AS bad_json
    FROM parsed_lines
    LEFT JOIN homes USING (parent_order_detail_id)
)
SELECT order_detail_id, rule, count(*) AS row_count
FROM (UNPIVOT tested ON * EXCLUDE (order_detail_id) INTO NAME rule VALUE broken)
WHERE broken
GROUP BY ALL
