WITH listed AS (
    SELECT order_id, order_detail_id FROM embedded_order_lines WHERE order_detail_id IS NOT NULL
),
kept AS (
    SELECT order_id, order_detail_id FROM pos_order_details WHERE product_modifier_id IS NULL
)
SELECT *, 'not_stored' AS problem FROM (FROM listed EXCEPT FROM kept)
UNION ALL
SELECT *, if(order_id IN (SELECT order_id FROM pos_orders), 'not_listed', 'no_order')
FROM (FROM kept EXCEPT FROM listed)
