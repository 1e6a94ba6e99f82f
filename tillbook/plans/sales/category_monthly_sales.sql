SELECT localMonth, orderType, coalesce(listed_as, 'Unmapped') AS category,
       coalesce(sum(items_quantity), 0) AS units, coalesce(sum(items_discount), 0) AS discount,
       coalesce(sum(items_total), 0) AS revenue, count(DISTINCT refId) AS order_count
FROM ordered_items
LEFT JOIN (SELECT sic, min(sic_category_1) AS listed_as
           FROM product_master WHERE country = 'ID' GROUP BY sic) USING (sic)
WHERE paymentStatus = 'COMPLETED' AND localMonth IS NOT NULL
GROUP BY ALL
