-- The columns of customer_segments that don't depend on the model.
SELECT customer_id,
       (max(max(order_date::DATE)) OVER () - max(order_date::DATE))::INT AS recency_days,
       count(DISTINCT order_id) AS order_count, greatest(sum(total_amount), 0) AS spend
FROM dated_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
