-- Every distinct text of a JSON list column that is a whole array, with its typed entries.
WITH texts AS (
    SELECT unnest([order_details, transactions, discounts, promotions]) AS text FROM pos_orders
    UNION
    SELECT unnest([discounts, promotions]) FROM pos_order_details
),
documents AS (
    SELECT text, CASE WHEN json_valid(text) THEN text END AS document FROM texts
),
scalars AS (
    SELECT text, list_transform(json_extract(document, '$[*]'), lambda entry: list_transform(
        ['$.discount_name', '$.promotion_name', '$.promotion_type', '$.payment_type_name',
         '$.transaction_id', '$.order_detail_id', '$.product_type',
         '$.discount_amount', '$.promotion_amount', '$.amount'],
        lambda path: CASE WHEN json_type(entry, path) NOT IN ('OBJECT', 'ARRAY')
                          THEN json_extract_string(entry, path) END)) AS fields
    FROM documents
    WHERE json_type(document) = 'ARRAY'
)
SELECT text, list_transform(fields, lambda f, i: {
    place: i,
    discount_name: f[1], promotion_name: f[2], promotion_type: f[3], payment_type_name: f[4],
    transaction_id: f[5], order_detail_id: f[6], product_type: f[7],
    discount_amount: try_cast(f[8] AS DOUBLE),
    promotion_amount: try_cast(f[9] AS DOUBLE),
    amount: try_cast(f[10] AS DOUBLE)
}) AS entries
FROM scalars
