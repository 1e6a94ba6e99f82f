-- All the waits that approx_service_percentiles summarises.
SELECT outlet_id, if(order_type ILIKE '%delivery%', 'Delivery', 'Pick Up') AS deliveryMethod,
       list(epoch(closed_date - order_date)) AS waits
FROM dated_sales
WHERE closed_date >= order_date
GROUP BY ALL
