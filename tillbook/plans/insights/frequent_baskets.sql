WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, sku[:7] AS code
    FROM pos_order_details
    WHERE product_modifier_id IS NULL AND sku IS NOT NULL
),
weighted AS (
    SELECT *, count(DISTINCT order_id) OVER () AS baskets,
           count(*) OVER (PARTITION BY code) / count(DISTINCT order_id) OVER () AS code_support
    FROM contents
),
subsets AS (
    SELECT order_id, baskets, [code] AS codes, code_support AS by_chance FROM weighted
    UNION ALL
    SELECT s.order_id, s.baskets, list_append(codes, code), by_chance * code_support
    FROM subsets s
    JOIN weighted w ON w.order_id = s.order_id AND w.code > s.codes[-1]
    WHERE len(codes) < 4
)
SELECT array_to_string(codes, ',') AS products, len(codes)::INT AS set_size, count(*) AS basket_count,
       count(*) / baskets AS support, support / any_value(by_chance) AS lift
FROM subsets
WHERE len(codes) > 1
GROUP BY codes, baskets
HAVING count(*) >= 5 AND count(*) * 1000 >= baskets
