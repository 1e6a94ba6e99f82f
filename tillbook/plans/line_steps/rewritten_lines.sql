-- Parsed lines with the promotion list that each would show if it were a bundle.
WITH renamed AS (
    SELECT *, list_transform(coalesce(promotion_list, []), lambda e: {
        kind: [if(e.promotion_name = 'GoFood Promotion', product_name, e.promotion_name),
               e.promotion_type],
        amount: e.promotion_amount}) AS named
    FROM parsed_lines
),
first_mentions AS (
    SELECT *, list_filter(named, lambda e, i: list_position([x.kind FOR x IN named], e.kind) = i)
              AS firsts
    FROM renamed
)
SELECT * EXCLUDE (named, firsts), list_transform(firsts, lambda e: {
    promotion_name: e.kind[1],
    promotion_type: e.kind[2],
    promotion_amount: list_sum([x.amount FOR x IN named IF x.kind IS NOT DISTINCT FROM e.kind])
}) AS merged_promotions
FROM first_mentions
