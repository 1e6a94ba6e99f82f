-- Raw orders with their four lists parsed; a list is null unless it is a whole array.
SELECT o.*, l.entries AS line_list, t.entries AS payment_list,
       d.entries AS discount_list, p.entries AS promotion_list,
       list_filter(['grabfood', 'shopeefood', 'gofood'],
                   lambda word: contains(lower(channel_detail || order_type), word))[1] AS platform,
       CASE WHEN contains(lower(discounts), 'wastage') THEN 'wastage'
            WHEN regexp_matches(lower(discounts), 'barista.*meal', 's') THEN 'meal' END AS write_off
FROM pos_orders o
LEFT JOIN json_lists l ON l.text = o.order_details
LEFT JOIN json_lists t ON t.text = o.transactions
LEFT JOIN json_lists d ON d.text = o.discounts
LEFT JOIN json_lists p ON p.text = o.promotions
