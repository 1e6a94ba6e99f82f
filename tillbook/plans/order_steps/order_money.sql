SELECT order_id AS refId, gross AS subTotal, discount, total, total_tax_amount AS tax,
       total_amount AS nettSales
FROM described_orders
