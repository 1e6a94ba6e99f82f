WITH updates AS (
    SELECT DISTINCT order_id, updated_at, update_id, status, payment_status, is_deleted
    FROM pos_order_updates
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS place,
           row_number() OVER (PARTITION BY order_id, status, payment_status, is_deleted
                              ORDER BY updated_at, update_id) AS place_in_state
    FROM updates
),
runs AS (
    SELECT order_id, status, payment_status, is_deleted, min(place) AS first_place,
           min(updated_at) AS valid_from, count(*) AS update_count
    FROM islands
    GROUP BY order_id, status, payment_status, is_deleted, place - place_in_state
)
SELECT order_id, (row_number() OVER in_turn)::INT AS version, status, payment_status, is_deleted,
       valid_from, lead(valid_from) OVER in_turn AS valid_to, update_count
FROM runs
WINDOW in_turn AS (PARTITION BY order_id ORDER BY first_place)
