WITH pos_orders AS (FROM orders_upsert)
SELECT refId, storeId, localDate, paymentMethod, orderStatus, paymentStatus, subTotal, discount,
       total, tax, nettSales, items_qty, food_qty
FROM (${order_fact})
