WITH listed AS (
    SELECT order_id, channel, channel_detail, list_concat(discount_list, promotion_list) AS entries
    FROM parsed_orders
),
flat AS (
    SELECT order_id, channel, channel_detail, place,
           coalesce(e.discount_name, e.promotion_name) AS name,
           coalesce(e.discount_amount, e.promotion_amount, 0) AS amount
    FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM listed)
),
pooled AS (
    SELECT order_id, sum(amount) AS amount,
           count(*) FILTER (channel = 'food_delivery' AND channel_detail = 'gofood') > 0 AS flag,
           list({name: name, amount: amount} ORDER BY place, name NULLS FIRST, amount) AS ranked
    FROM flat
    GROUP BY order_id
)
SELECT order_id, flag AS gofood_flag,
       ranked[1].name AS promoName1, ranked[1].amount AS promoAmount1,
       ranked[2].name AS promoName2, ranked[2].amount AS promoAmount2,
       ranked[3].name AS promoName3, ranked[3].amount AS promoAmount3,
       amount AS promoAmountTotal
FROM pooled
