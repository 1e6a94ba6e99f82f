SELECT order_id AS refId, order_reference AS invoiceNumber, outlet_id AS storeId,
       outlet_name AS storeName, customer_id AS customerRefId,
       customer_phone_number AS phoneNumber, customer_email AS customerEmail,
       customerName, order_date AS createdAt, order_date AS "localTime",
       localDate, localMonth, localWeek
FROM described_orders
