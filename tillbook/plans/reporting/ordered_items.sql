-- The filled columns of the item fact, before the product master repeats any row.
SELECT order_id AS refId, order_reference AS invoiceNumber, outlet_id AS storeId,
       customer_id AS customerRefId, customer_phone_number AS phoneNumber,
       COLUMNS('^(paymentMethod|local|promoName|promoValue|items_|variant)'),
       deliveryMethod, order_date AS createdAt, order_date AS "localTime",
       gross AS subTotal, discount_item AS discount, total_item AS total, total_tax_amount AS tax,
       orderStatus, o.subtotal AS nettSales, 0::DOUBLE AS refund, 'IDR' AS currency,
       'N' AS useFlashPoint, 0::DOUBLE AS flashPointAmountPaid, nettSales AS localCurrencyAmountPaid,
       invoiceNumber AS orderNumber, paymentStatus_item AS paymentStatus,
       customer_email AS customerEmail, outlet_name AS storeName, storeName AS storeNameInternal,
       storeId AS sh_storeId, orderType_item AS orderType,
       product_id AS storehub_productId, product_id AS flashapp_productId, sic AS storehubSKU,
       product_name AS flashAppProductName, product_name AS globalProductName, sic,
       createdAt AS created_1, closed_date AS processed_3, closed_date AS completed_4,
       'POS' AS userPlatform, total_shipping_amount AS items_deliveryFee,
       bundle_product_id AS bundleItemId
FROM described_items
JOIN described_orders o USING (order_id)
LEFT JOIN gofood_promo_names USING (order_id)
