WITH entries AS (
    SELECT order_id, unnest(promotion_list) AS e FROM product_items
    UNION ALL
    SELECT order_id, unnest(discount_list) FROM product_items
),
totals AS (
    SELECT order_id, coalesce(e.promotion_name, e.discount_name) AS name,
           sum(coalesce(e.promotion_amount, e.discount_amount, 0)) AS total_amount
    FROM entries
    GROUP BY ALL
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY name NULLS FIRST)::INT AS position,
       name, total_amount
FROM totals
