WITH sold AS (
    SELECT storeId, localMonth, sic, coalesce(sum(items_quantity), 0) AS units,
           coalesce(sum(items_total), 0) AS revenue, count(DISTINCT refId) AS order_count
    FROM item_fact
    WHERE paymentStatus = 'COMPLETED' AND storeId IS NOT NULL AND localMonth IS NOT NULL
      AND sic <> 'OTH0019'
    GROUP BY ALL
)
SELECT storeId, localMonth,
       row_number() OVER (PARTITION BY storeId, localMonth ORDER BY units DESC, sic)::INT
           AS product_rank,
       sic, units, revenue, order_count
FROM sold
QUALIFY product_rank <= 10
