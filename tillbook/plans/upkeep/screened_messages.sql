-- Each distinct till message as a JSON document, with its outcome.
WITH documents AS (
    SELECT DISTINCT message_id, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc
    FROM pos_order_feed
),
tested AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(doc, '$.order_id') IS DISTINCT FROM 'VARCHAR' OR (doc ->> 'order_id') = ''
            THEN 'no_order_id'
        WHEN (doc ->> 'order_date') IS NULL OR list_bool_or([
                strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') IS DISTINCT FROM text
                FOR text IN json_extract_string(doc, ['order_date', 'closed_date'])])
            THEN 'bad_date'
        WHEN list_bool_or([
                text IS NOT NULL AND try_cast(text AS DECIMAL(30, 8)) IS NULL
                FOR text IN json_extract_string(doc, [
                    'subtotal', 'total_order_amount', 'total_tax_amount',
                    'total_additional_final_amount', 'total_discount_amount',
                    'total_promotion_amount', 'total_amount', 'total_shipping_amount'])])
            THEN 'bad_amount'
    END AS fault
    FROM documents
)
SELECT message_id, if(fault IS NULL, doc, NULL) AS good,
       coalesce(fault, if(message_id = max(message_id) OVER (PARTITION BY fault, doc ->> 'order_id'),
                          'loaded', 'superseded')) AS outcome
FROM tested
