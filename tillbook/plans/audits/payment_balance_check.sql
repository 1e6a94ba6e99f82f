WITH summed AS (
    SELECT order_id, outlet_id, coalesce(len(payment_list), 0) AS payment_count, total_amount,
           coalesce(list_sum([p.amount FOR p IN payment_list]), 0) AS paid,
           coalesce(list_sum([p.amount FOR p IN payment_list IF p.place > 3]), 0) AS beyond_slots
    FROM parsed_orders
    WHERE status IS DISTINCT FROM 'cancelled'
)
SELECT *, round((paid - coalesce(total_amount, 0))::DECIMAL(30, 8), 2)::DOUBLE AS balance
FROM summed
WHERE abs(paid - coalesce(total_amount, 0)) > 0.001 OR abs(beyond_slots) > 0.001
