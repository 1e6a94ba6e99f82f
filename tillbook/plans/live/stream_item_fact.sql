SELECT refId, localDate, paymentStatus, sic, globalProductName, bundleItemId, variantSize,
       variantMilkType, items_quantity, items_subTotal, items_discount, items_total, items_tax
FROM item_fact
