WITH activity AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort_month,
           date_diff('month', first_order, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS order_count,
           coalesce(sum(total_amount), 0) AS nett_sales
    FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_order
          FROM dated_sales WHERE customer_id IS NOT NULL)
    GROUP BY ALL
)
SELECT *, active_customers / max(active_customers) OVER (PARTITION BY cohort_month) AS retention
FROM activity
