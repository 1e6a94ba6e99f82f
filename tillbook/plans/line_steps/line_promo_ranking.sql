WITH ranked AS (
    SELECT order_id, order_detail_id, list_sort(list_transform(
        list_concat(discount_list, promotion_list),
        lambda e, i: {cost: -coalesce(e.discount_amount, e.promotion_amount, 0), place: i,
                      name: coalesce(e.discount_name, e.promotion_name)})) AS entries
    FROM parsed_lines
)
SELECT order_id, order_detail_id, place::INT AS promo_rank, e.name AS promo_name,
       -e.cost AS promo_amount
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM ranked)
WHERE e.cost < 0
