SELECT order_id AS refId, deliveryMethod, orderStatus, orderType, orderType_item,
       paymentStatus, paymentStatus_item
FROM described_orders
