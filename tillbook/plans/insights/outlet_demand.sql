-- The columns of outlet_demand_forecast that don't depend on the model.
WITH demand AS (
    SELECT outlet_id, order_date::DATE AS localDate, count(DISTINCT order_id) AS orders
    FROM dated_sales
    WHERE outlet_id IS NOT NULL
    GROUP BY ALL
),
march AS (
    SELECT outlet_id, DATE '2026-03-01' + unnest(range(31))::INT AS localDate,
           sum(orders) / (DATE '2026-03-01' - (SELECT min(localDate) FROM demand)) AS baseline
    FROM demand
    WHERE demand.localDate < DATE '2026-03-01'
    GROUP BY outlet_id
)
SELECT outlet_id, localDate, coalesce(orders, 0) AS actual, baseline
FROM march
LEFT JOIN demand USING (outlet_id, localDate)
