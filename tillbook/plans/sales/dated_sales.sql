-- The order rows that count in reports over time.
SELECT *, strftime(order_date, '%Y-%m') AS localMonth
FROM parsed_orders
WHERE order_date IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
