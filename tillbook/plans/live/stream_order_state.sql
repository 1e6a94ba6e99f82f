SELECT order_id, update_id, updated_at, is_deleted, status, payment_status, total_amount,
       count(*) OVER per_order AS update_count,
       min(updated_at) FILTER (lower(status) = 'cancelled' OR upper(payment_status) = 'REFUNDED')
           OVER per_order AS first_cancelled_at
FROM (SELECT DISTINCT * FROM pos_order_updates)
WINDOW per_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (per_order ORDER BY updated_at DESC, update_id DESC) = 1
