WITH listed AS (
    SELECT order_id, list_distinct(flatten(list([e.order_detail_id FOR e IN line_list]))) AS expected
    FROM parsed_orders
    GROUP BY ALL
),
arrived AS (
    SELECT order_id, list(DISTINCT order_detail_id) AS present FROM pos_order_details GROUP BY ALL
),
counted AS (
    SELECT order_id, expected IS NULL AS orderless,
           coalesce(len(expected), 0) AS listed_count,
           coalesce(len(present), 0) AS line_count,
           listed_count - coalesce(len(list_intersect(expected, present)), 0) AS missing_count
    FROM listed
    FULL JOIN arrived USING (order_id)
)
SELECT order_id,
       CASE WHEN orderless THEN 'waiting_for_order'
            WHEN line_count = 0 OR missing_count > 0 THEN 'waiting_for_lines'
            ELSE 'complete' END AS state,
       listed_count, line_count, missing_count
FROM counted
