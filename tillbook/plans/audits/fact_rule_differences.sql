SELECT order_id AS refId,
       concat_ws(',',
           if(paymentStatus <> paymentStatus_item, 'paymentStatus', NULL),
           if(orderType <> orderType_item, 'orderType', NULL),
           if((discount IS NULL) <> (discount_item IS NULL) OR abs(discount - discount_item) > 0.001,
              'discount', NULL),
           if(abs(total - total_item) > 0.001, 'total', NULL)) AS differing,
       paymentStatus, paymentStatus_item, orderType, orderType_item,
       discount, discount_item, total, total_item
FROM described_orders
WHERE differing <> ''
