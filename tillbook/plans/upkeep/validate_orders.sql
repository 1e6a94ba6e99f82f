WITH versions AS (
    SELECT order_id, count(*) AS copies, count(DISTINCT o) AS variants FROM pos_orders o GROUP BY ALL
),
tested AS (
    SELECT order_id,
           copies > 1 AS repeated_id,
           variants > 1 AS conflicting_rows,
           order_date IS NULL AS no_order_date,
           closed_date < order_date AS closed_before_order,
           gross + stated IS NULL AS null_amount,
           least(total_order_amount, total_tax_amount, total_additional_final_amount,
                 total_discount_amount, total_promotion_amount) < 0 AS negative_amount,
           list_count([order_details, transactions, discounts, promotions])
               > list_count([line_list, payment_list, discount_list, promotion_list]) AS bad_json,
           currency IS DISTINCT FROM 'IDR' AS other_currency
    FROM described_orders
    JOIN versions USING (order_id)
)
SELECT order_id, rule, count(*) AS row_count
FROM (UNPIVOT tested ON * EXCLUDE (order_id) INTO NAME rule VALUE broken)
WHERE broken
GROUP BY ALL
