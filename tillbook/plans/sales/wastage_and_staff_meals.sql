SELECT outlet_id, localMonth,
       count(*) FILTER (write_off = 'wastage') AS wastage_count,
       count(*) FILTER (write_off = 'meal') AS meal_count,
       coalesce(sum(total_order_amount), 0) AS gross_amount,
       coalesce(sum(total_order_amount) FILTER (write_off = 'wastage'), 0) AS wastage_amount,
       coalesce(sum(total_order_amount) FILTER (write_off = 'meal'), 0) AS meal_amount,
       (wastage_amount + meal_amount) / nullif(gross_amount, 0) AS written_off_share
FROM dated_sales
GROUP BY outlet_id, localMonth
