SELECT s.order_id,
       coalesce(names[1], s.promoName1) AS promoName1,
       coalesce(names[2], s.promoName2) AS promoName2,
       coalesce(names[3], s.promoName2) AS promoName3,
       promoAmount1 AS promoValue1, promoAmount2 AS promoValue2, promoAmount3 AS promoValue3
FROM order_promo_slots s
LEFT JOIN (SELECT order_id, true AS gofood_flag, list(name ORDER BY position) AS names
           FROM item_promo_totals GROUP BY order_id) USING (order_id, gofood_flag)
