WITH days AS (
    SELECT storeId, localDate,
           count(DISTINCT refId) FILTER (paymentStatus = 'COMPLETED') AS order_count,
           count(DISTINCT refId) FILTER (paymentStatus = 'CANCELLED') AS cancelled_count,
           coalesce(sum(COLUMNS('^(subTotal|discount|tax|total|items_qty)$'))
                    FILTER (paymentStatus = 'COMPLETED'), 0)
    FROM order_fact
    WHERE localDate IS NOT NULL
    GROUP BY storeId, localDate
)
SELECT storeId, localDate, order_count, cancelled_count, subTotal, discount, tax, total,
       items_qty::BIGINT AS items_qty, total / nullif(order_count, 0) AS average_ticket,
       sum(total) OVER (PARTITION BY storeId ORDER BY localDate
                        RANGE INTERVAL 6 DAYS PRECEDING) AS total_7d
FROM days
