WITH entries AS (
    SELECT message_id, good ->> 'order_id' AS order_id, unnest(good -> '$.lines[*]') AS e,
           generate_subscripts(good -> '$.lines[*]', 1)::INT AS line_number
    FROM screened_messages
    WHERE outcome = 'loaded'
)
SELECT message_id, line_number, e ->> 'order_detail_id' AS order_detail_id, order_id,
       unnest(json_transform(e, '{
           "parent_order_detail_id": "VARCHAR", "product_modifier_id": "VARCHAR",
           "modifier_product_sku": "VARCHAR", "sku": "VARCHAR", "product_id": "VARCHAR",
           "product_name": "VARCHAR", "product_generic_name": "VARCHAR", "quantity": "DOUBLE",
           "base_price": "DOUBLE", "total_order_amount": "DOUBLE", "subtotal": "DOUBLE",
           "additional_charge": "DOUBLE", "tax_amount": "DOUBLE", "tax_percentage": "DOUBLE",
           "discount_amount": "DOUBLE", "discount_order_amount": "DOUBLE"}')),
       json_normalize(e -> 'discounts')::VARCHAR AS discounts,
       json_normalize(e -> 'promotions')::VARCHAR AS promotions
FROM entries
WHERE (e ->> 'order_detail_id') <> ''
