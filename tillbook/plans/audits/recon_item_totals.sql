SELECT refId AS RefId, localDate AS LocalDate,
       sum(items_subTotal) AS Item_SubTotal, sum(items_discount) AS Item_Discount,
       sum(items_total) AS Item_Total, sum(items_tax) AS Item_Tax
FROM item_fact
WHERE paymentStatus = 'COMPLETED'
GROUP BY ALL
