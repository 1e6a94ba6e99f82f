WITH figures AS (
    SELECT order_id, channel_detail, known AS stated_amount,
           coalesce(list_sum([e.discount_amount FOR e IN discount_list]), 0)
               + coalesce(list_sum([e.promotion_amount FOR e IN promotion_list]), 0) AS listed_amount,
           coalesce(on_lines, 0) AS line_amount
    FROM described_orders
    LEFT JOIN (SELECT order_id, sum(disc_promo_amount_total) AS on_lines
               FROM parsed_lines GROUP BY ALL) USING (order_id)
)
SELECT * FROM figures
WHERE greatest(stated_amount, listed_amount, line_amount)
    - least(stated_amount, listed_amount, line_amount) > 0.001
