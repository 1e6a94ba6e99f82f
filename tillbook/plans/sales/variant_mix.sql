WITH taken AS (
    SELECT sic, items_quantity, count(*) OVER (PARTITION BY sic) AS product_rows, COLUMNS('^variant')
    FROM item_fact
    WHERE paymentStatus = 'COMPLETED' AND sic IS NOT NULL
)
SELECT sic, attribute, choice, count(*) AS item_rows, coalesce(sum(items_quantity), 0) AS units,
       count(*) / any_value(product_rows) AS share
FROM (UNPIVOT taken ON COLUMNS('^variant') INTO NAME attribute VALUE choice)
GROUP BY ALL
