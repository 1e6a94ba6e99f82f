WITH pos_orders AS (FROM orders_upsert), pos_order_details AS (FROM order_details_upsert)
SELECT refId, localDate, paymentStatus, sic, globalProductName, bundleItemId, promoName1,
       variantSize, items_quantity, items_subTotal, items_discount, items_total, items_tax
FROM (${item_fact})
