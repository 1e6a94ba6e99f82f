SELECT order_id AS refId, gross AS subTotal, discount_item AS discount, total_item AS total,
       total_tax_amount AS tax, o.subtotal AS nettSales
FROM described_orders o
