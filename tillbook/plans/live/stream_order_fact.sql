WITH pos_orders AS (FROM feed_orders)
SELECT refId, message_id, storeId, localDate, localWeek, paymentMethod1, paymentMethod, orderType,
       paymentStatus, f.subTotal, discount, total, tax, nettSales, items_qty, food_qty
FROM (${order_fact}) f
JOIN feed_orders ON order_id = refId
