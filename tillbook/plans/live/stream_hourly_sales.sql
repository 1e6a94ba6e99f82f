SELECT outlet_id, date_trunc('hour', order_date) AS hour_start,
       count(*) FILTER (status IS DISTINCT FROM 'cancelled') AS order_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       coalesce(sum(total_amount) FILTER (status IS DISTINCT FROM 'cancelled'), 0) AS nett_sales
FROM (SELECT DISTINCT * FROM pos_orders WHERE order_date IS NOT NULL)
GROUP BY ALL
