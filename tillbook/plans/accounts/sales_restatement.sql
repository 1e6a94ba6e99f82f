WITH versions AS (
    SELECT refId, storeId, localDate, paymentStatus, total, false AS is_after FROM order_fact
    UNION ALL
    SELECT refId, storeId, localDate, paymentStatus, total, true FROM order_fact_refresh
),
cells AS (
    SELECT storeId, strftime(localDate, '%Y-%m') AS localMonth,
           coalesce(sum(total) FILTER (NOT is_after AND paymentStatus = 'COMPLETED'), 0) AS earlier,
           coalesce(sum(total) FILTER (is_after AND paymentStatus = 'COMPLETED'), 0) AS later,
           CASE WHEN refId NOT IN (SELECT refId FROM versions WHERE NOT is_after) THEN 'late'
                WHEN refId NOT IN (SELECT refId FROM versions WHERE is_after) THEN 'deleted'
                WHEN count(DISTINCT is_after) = 1 THEN 'moved'
                WHEN count(DISTINCT is_after) FILTER (paymentStatus = 'COMPLETED') = 1 THEN 'status'
                ELSE 'edit' END AS cause
    FROM versions
    GROUP BY refId, storeId, localMonth
),
sums AS (
    SELECT storeId, localMonth, sum(earlier) AS total_before,
           sum(if(cause = 'late', later - earlier, 0)) AS late_change,
           sum(if(cause = 'deleted', later - earlier, 0)) AS deleted_change,
           sum(if(cause = 'moved', later - earlier, 0)) AS moved_change,
           sum(if(cause = 'status', later - earlier, 0)) AS status_change,
           sum(if(cause = 'edit', later - earlier, 0)) AS edit_change,
           sum(later) AS total_after,
           count(*) FILTER (abs(later - earlier) > 0.001) AS changed_count
    FROM cells
    GROUP BY storeId, localMonth
)
SELECT storeId, localMonth, round(COLUMNS('^total_|_change$')::DECIMAL(30, 7), 2)::DOUBLE,
       changed_count
FROM sums
