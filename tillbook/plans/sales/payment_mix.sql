WITH by_type AS (
    SELECT outlet_id, localMonth, p.payment_type_name, count(*) AS payment_count,
           count(DISTINCT order_id) AS order_count,
           count(*) FILTER (len(payment_list) > 1) AS split_count,
           coalesce(sum(p.amount), 0) AS amount
    FROM (SELECT *, unnest(payment_list) AS p FROM dated_sales)
    GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY outlet_id, localMonth), 0) AS share
FROM by_type
