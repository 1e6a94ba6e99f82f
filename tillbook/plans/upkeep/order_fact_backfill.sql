WITH versions AS (
    SELECT false AS corrected, localDate, paymentStatus, total FROM order_fact
    UNION ALL
    SELECT true, localDate, paymentStatus, total FROM order_fact_refresh
)
SELECT localDate, corrected AS rebuilt, count(*) AS row_count,
       count(*) FILTER (paymentStatus = 'CANCELLED') AS cancelled_count,
       coalesce(sum(total), 0) AS total
FROM versions
WHERE corrected = coalesce(localDate >= DATE '2026-03-01', false)
GROUP BY ALL
