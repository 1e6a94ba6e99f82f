SELECT CASE grouping(localMonth, orderType, storeId)
           WHEN 0 THEN 'store' WHEN 1 THEN 'type' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       localMonth, orderType, storeId,
       count(DISTINCT refId) AS order_count, count(DISTINCT customerRefId) AS customer_count,
       coalesce(sum(discount), 0) AS discount, coalesce(sum(total), 0) AS total
FROM order_fact
WHERE paymentStatus = 'COMPLETED'
GROUP BY ROLLUP (localMonth, orderType, storeId)
HAVING count(*) > 0
