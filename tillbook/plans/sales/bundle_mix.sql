WITH picks AS (
    SELECT bundleItemId, sic, count(DISTINCT refId) AS order_count,
           coalesce(sum(items_quantity), 0) AS units, coalesce(sum(items_discount), 0) AS discount,
           coalesce(sum(items_total), 0) AS revenue
    FROM item_fact
    WHERE paymentStatus = 'COMPLETED' AND bundleItemId IS NOT NULL
    GROUP BY ALL
)
SELECT *, units / nullif(sum(units) OVER (PARTITION BY bundleItemId), 0) AS unit_share FROM picks
