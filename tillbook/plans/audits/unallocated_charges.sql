WITH weights AS (
    SELECT order_id, count(*) AS lines, sum(tax_amount::DECIMAL(30, 8)) AS of_tax,
           sum(additional_charge::DECIMAL(30, 8)) AS of_charge
    FROM pos_order_details
    GROUP BY ALL
),
charges AS (
    SELECT order_id, lines, unnest(['tax', 'additional_charge']) AS kind,
           unnest([total_tax_amount, total_additional_final_amount]) AS amount,
           unnest([of_tax, of_charge]) AS weight
    FROM pos_orders
    LEFT JOIN weights USING (order_id)
)
SELECT order_id, kind, amount, if(lines IS NULL, 'no_lines', 'no_weight') AS reason,
       coalesce(lines, 0) AS line_count
FROM charges
WHERE amount <> 0 AND coalesce(weight, 0) = 0
