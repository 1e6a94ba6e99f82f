-- Parsed lines, once per row of their order, with prorated charges and their ten amounts as a list.
WITH joined AS (
    SELECT l.*, total_tax_amount, total_additional_final_amount
    FROM rewritten_lines l
    LEFT JOIN pos_orders USING (order_id)
),
weights AS (
    SELECT order_id,
           nullif(sum(tax_amount::DECIMAL(30, 8)), 0)::DOUBLE AS tax_weight,
           nullif(sum(additional_charge::DECIMAL(30, 8)), 0)::DOUBLE AS charge_weight
    FROM joined
    GROUP BY order_id
),
shared AS (
    SELECT joined.* REPLACE (
        coalesce(tax_amount / tax_weight * total_tax_amount, 0) AS tax_amount,
        coalesce(additional_charge / charge_weight * total_additional_final_amount, 0)
            AS additional_charge)
    FROM joined
    JOIN weights USING (order_id)
)
SELECT *, [subtotal, total_order_amount, tax_amount, additional_charge, discount_amount,
           discount_order_amount, disc_promo_amount_1, disc_promo_amount_2, disc_promo_amount_3,
           disc_promo_amount_total] AS amounts
FROM shared
