-- Each prorated line once per prorated bundle row that is its parent, with its share by quantity.
WITH pairs AS (
    SELECT c.*
    FROM prorated_lines c
    JOIN prorated_lines b ON b.role = 'bundle' AND b.order_detail_id = c.parent_order_detail_id
),
units AS (
    SELECT parent_order_detail_id, nullif(sum(quantity), 0) AS all_units FROM pairs GROUP BY ALL
)
SELECT pairs.* REPLACE (amounts[:8] || [slots[3], amounts[10]] AS amounts),
       quantity / all_units AS bnd_factor
FROM pairs
JOIN units USING (parent_order_detail_id)
