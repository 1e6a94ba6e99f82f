-- The true counts behind approx_distinct_customers.
SELECT ['outlet_month', 'outlet', 'month', 'all'][grouping(outlet_id, localMonth) + 1] AS level,
       outlet_id, localMonth, count(DISTINCT customer_id) AS customers
FROM (SELECT *, strftime(order_date, '%Y-%m') AS localMonth FROM pos_orders)
WHERE customer_id IS NOT NULL AND outlet_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY CUBE (outlet_id, localMonth)
