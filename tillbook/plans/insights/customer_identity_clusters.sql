WITH RECURSIVE contacts AS (
    SELECT customer_id, regexp_replace(customer_phone_number, '[^0-9]', '', 'g') AS contact
    FROM pos_orders
    WHERE customer_id IS NOT NULL AND regexp_matches(customer_phone_number, '[1-9]')
    UNION
    SELECT customer_id, trim(lower(customer_email), ' ')
    FROM pos_orders
    WHERE customer_id IS NOT NULL AND contains(customer_email, '@')
),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS relative FROM pos_orders WHERE customer_id IS NOT NULL
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached
    JOIN contacts ours ON ours.customer_id = reached.relative
    JOIN contacts theirs ON theirs.contact = ours.contact
)
SELECT customer_id, min(relative) AS person_id, count(*) AS account_count FROM reached GROUP BY ALL
