-- Raw lines with their lists parsed, their role and their listed amounts.
SELECT l.*, d.entries AS discount_list, p.entries AS promotion_list,
       CASE WHEN product_modifier_id IS NOT NULL THEN 'modifier'
            WHEN starts_with(sku, 'BND')
                 OR regexp_matches(product_name, 'Buy 1.*Get 1|Solo Meal.*\+', 's') THEN 'bundle'
            ELSE 'plain' END AS role,
       list_transform([1, 2, 3], lambda n: coalesce(d.entries[n].discount_amount, 0)
                                         + coalesce(p.entries[n].promotion_amount, 0)) AS slots,
       slots[1] AS disc_promo_amount_1,
       slots[2] AS disc_promo_amount_2,
       CASE WHEN role = 'modifier' THEN slots[3]
            ELSE coalesce(p.entries[3].promotion_amount, 0) END AS disc_promo_amount_3,
       coalesce(list_sum([e.discount_amount FOR e IN d.entries]), 0)
           + coalesce(list_sum([e.promotion_amount FOR e IN p.entries]), 0) AS disc_promo_amount_total
FROM pos_order_details l
LEFT JOIN json_lists d ON d.text = l.discounts
LEFT JOIN json_lists p ON p.text = l.promotions
