SELECT i.refId, i.localDate, sic, globalProductName, bundleItemId, items_promoName1, items_discount,
       items_tax, items_total, items_discount / Item_Discount AS discount_share,
       Order_Discount, Discount_Difference, Total_Difference
FROM reconciliation_report r
JOIN item_fact i ON i.refId = r.RefId AND i.localDate = r.LocalDate
WHERE Is_Anomaly AND Item_Discount > 0 AND contains(r.paymentMethod1, 'GoFood')
  AND paymentStatus = 'COMPLETED'
