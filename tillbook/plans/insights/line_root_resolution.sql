WITH RECURSIVE links AS (
    SELECT order_detail_id AS id, min(parent_order_detail_id) AS parent
    FROM pos_order_details
    GROUP BY ALL
),
descent AS (
    SELECT id, if(parent IS NULL, id, NULL) AS root_id, if(parent IS NULL, 0, NULL) AS depth
    FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT id FROM links)
    UNION ALL
    SELECT links.id, root_id, depth + 1 FROM descent JOIN links ON links.parent = descent.id
)
SELECT links.id AS order_detail_id,
       CASE WHEN descent.id IS NULL THEN 'loop' WHEN root_id IS NULL THEN 'broken' ELSE 'rooted' END
           AS state,
       root_id, depth
FROM links
LEFT JOIN descent ON descent.id = links.id
