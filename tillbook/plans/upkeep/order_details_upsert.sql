SELECT *, NULL::BIGINT AS update_id
FROM pos_order_details
WHERE order_detail_id NOT IN (SELECT order_detail_id FROM pos_detail_updates)
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at, is_deleted)
FROM pos_detail_updates
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY updated_at DESC, update_id DESC) = 1
    AND NOT is_deleted
