-- The filled columns of the order fact.
SELECT order_id AS refId, order_reference AS invoiceNumber, outlet_id AS storeId,
       customer_id AS customerRefId, customer_phone_number AS phoneNumber,
       COLUMNS('^paymentMethod'), deliveryMethod, order_date AS createdAt, order_date AS "localTime",
       localDate, localMonth, localWeek, gross AS subTotal, discount, total,
       total_tax_amount AS tax, tax AS actual_tax, orderStatus, total_amount AS nettSales, currency,
       line_list[1].order_detail_id AS orderNumber, paymentStatus, customerName,
       customer_email AS customerEmail, outlet_name AS storeName, outlet_code AS storeNameInternal,
       storeId AS sh_storeId, orderType, discounts AS coupon_applied,
       discount_list[1].discount_name AS promoName1, discount_list[1].discount_amount AS promoValue1,
       discount_list[2].discount_name AS promoName2, discount_list[2].discount_amount AS promoValue2,
       discount_list[3].discount_name AS promoName3, discount_list[3].discount_amount AS promoValue3,
       nettSales AS totalPay, payment_list[1].transaction_id AS trx_numbers,
       createdAt AS created_1, closed_date AS processed_3, closed_date AS completed_4,
       'POS' AS userPlatform, total_shipping_amount AS deliveryFee, items_qty, food_qty
FROM described_orders
LEFT JOIN order_item_counts USING (order_id)
