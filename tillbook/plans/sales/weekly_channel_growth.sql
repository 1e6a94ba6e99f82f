WITH weeks AS (
    SELECT coalesce(platform, 'offline') AS platform, date_trunc('week', order_date)::DATE AS monday,
           count(DISTINCT order_id) AS order_count, coalesce(sum(total_amount), 0) AS nett_sales
    FROM dated_sales
    GROUP BY ALL
)
SELECT w.platform, strftime(w.monday, '%G-%V') AS localWeek, w.order_count, w.nett_sales,
       w.nett_sales / nullif(sum(w.nett_sales) OVER (PARTITION BY w.monday), 0) AS share,
       w.nett_sales / nullif(earlier.nett_sales, 0) AS growth_factor
FROM weeks w
LEFT JOIN weeks earlier ON earlier.platform = w.platform AND earlier.monday = w.monday - 7
