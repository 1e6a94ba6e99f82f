WITH reports AS (
    SELECT false AS updated, * FROM reconciliation_report
    UNION ALL (
        WITH pos_orders AS (FROM orders_upsert), pos_order_details AS (FROM order_details_upsert)
        SELECT true, * FROM (${reconciliation_report})
    )
),
states AS (
    SELECT RefId, updated, if(bool_or(Is_Anomaly), 'anomaly', 'matched') AS state,
           sum(abs(Total_Difference)) AS gap
    FROM reports
    GROUP BY ALL
)
SELECT RefId,
       coalesce(any_value(state) FILTER (NOT updated), 'absent') AS state_before,
       coalesce(any_value(state) FILTER (updated), 'absent') AS state_after,
       any_value(gap) FILTER (NOT updated) AS gap_before,
       any_value(gap) FILTER (updated) AS gap_after
FROM states
GROUP BY RefId
HAVING state_before <> state_after
