-- The loaded till messages as raw orders.
SELECT unnest(json_transform(good, '{
    "order_id": "VARCHAR", "order_reference": "VARCHAR", "outlet_id": "VARCHAR",
    "outlet_name": "VARCHAR", "outlet_code": "VARCHAR", "customer_id": "VARCHAR",
    "customer_phone_number": "VARCHAR", "customer_first_name": "VARCHAR",
    "customer_last_name": "VARCHAR", "customer_email": "VARCHAR", "channel": "VARCHAR",
    "channel_detail": "VARCHAR", "order_type": "VARCHAR", "order_date": "TIMESTAMP",
    "closed_date": "TIMESTAMP", "status": "VARCHAR", "payment_status": "VARCHAR",
    "currency": "VARCHAR", "subtotal": "DOUBLE", "total_order_amount": "DOUBLE",
    "total_tax_amount": "DOUBLE", "total_additional_final_amount": "DOUBLE",
    "total_discount_amount": "DOUBLE", "total_promotion_amount": "DOUBLE",
    "total_amount": "DOUBLE", "total_shipping_amount": "DOUBLE", "order_details": "VARCHAR",
    "transactions": "VARCHAR", "discounts": "VARCHAR", "promotions": "VARCHAR"}')), message_id
FROM screened_messages
WHERE outcome = 'loaded'
