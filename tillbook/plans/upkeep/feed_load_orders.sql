SELECT message_id, outcome, good ->> 'order_id' AS order_id, good ->> 'outlet_id' AS outlet_id,
       (good ->> 'order_date')::TIMESTAMP AS order_date, good ->> 'status' AS status,
       (good ->> 'total_amount')::DOUBLE AS total_amount,
       if(good IS NULL, NULL, coalesce(json_array_length(good, '$.lines'), 0))::BIGINT AS line_count
FROM screened_messages
