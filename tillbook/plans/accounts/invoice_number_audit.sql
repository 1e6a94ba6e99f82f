WITH numbered AS (
    SELECT order_id, regexp_extract(order_reference, '[0-9]*$')[-18:] AS digits,
           order_reference[:length(order_reference) - length(digits)] AS series,
           try_cast(digits AS BIGINT) AS number
    FROM (SELECT order_id, order_reference FROM pos_orders
          UNION SELECT NULL, order_reference FROM pos_order_updates)
),
used AS (
    SELECT series, number, count(DISTINCT order_id) AS order_count,
           lead(number) OVER (PARTITION BY series ORDER BY number) AS next_used
    FROM numbered
    WHERE order_id IS NOT NULL AND number IS NOT NULL
    GROUP BY series, number
)
SELECT series, 'gap' AS finding, number + 1 AS first_number, next_used - 1 AS last_number,
       0::BIGINT AS order_count,
       (SELECT count(DISTINCT n.number) FROM numbered n
        WHERE n.series = used.series AND n.number > used.number AND n.number < next_used) AS late_count
FROM used WHERE next_used > number + 1
UNION ALL
SELECT series, 'reused', number, number, order_count, 0 FROM used WHERE order_count > 1
