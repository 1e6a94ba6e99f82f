-- What each customer bought before and after the day on which product_recommendations trains.
SELECT customer_id, list(DISTINCT sku[:7]) FILTER (order_date < '2026-03-01') AS before,
       coalesce(list(sku[:7]) FILTER (order_date >= '2026-03-01'), []) AS after
FROM dated_sales
JOIN pos_order_details USING (order_id)
WHERE customer_id IS NOT NULL AND product_modifier_id IS NULL AND sku IS NOT NULL
GROUP BY customer_id
HAVING before IS NOT NULL
