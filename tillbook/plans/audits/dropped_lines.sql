WITH parents AS (
    SELECT order_id, order_detail_id AS parent_order_detail_id, list(sku) AS parent_skus
    FROM parsed_lines
    WHERE role <> 'modifier'
    GROUP BY ALL
),
children AS (
    SELECT parent_order_detail_id AS order_detail_id, sum(quantity) AS units
    FROM pos_order_details
    GROUP BY parent_order_detail_id
)
SELECT order_id, order_detail_id, sku,
       CASE WHEN order_id NOT IN (SELECT order_id FROM pos_orders) THEN 'no_order'
            WHEN role = 'bundle' AND coalesce(units, 0) = 0 THEN 'empty_bundle'
            WHEN role = 'modifier' AND parent_skus IS NULL THEN 'no_parent'
            WHEN role = 'modifier' AND list_contains(parent_skus, sku) IS NOT TRUE THEN 'sku_mismatch'
       END AS reason,
       total_order_amount AS amount
FROM parsed_lines l
LEFT JOIN parents USING (order_id, parent_order_detail_id)
LEFT JOIN children USING (order_detail_id)
WHERE reason IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parsed_lines b
                  WHERE b.role = 'bundle' AND b.order_detail_id = l.parent_order_detail_id)
