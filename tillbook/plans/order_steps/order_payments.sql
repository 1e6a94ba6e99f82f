SELECT order_id AS refId, COLUMNS('^paymentMethod'), payment_list[1].transaction_id AS trx_numbers
FROM described_orders
