WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM dated_sales),
uses AS (
    SELECT row_id, 'discount' AS kind, e.discount_name AS name, e.discount_amount AS amount
    FROM (SELECT row_id, unnest(discount_list) AS e FROM numbered)
    UNION ALL
    SELECT row_id, 'promotion', e.promotion_name, e.promotion_amount
    FROM (SELECT row_id, unnest(promotion_list) AS e FROM numbered)
),
per_row AS (
    SELECT row_id, kind, name, count(*) AS mentions, sum(amount) AS amount
    FROM uses
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT localMonth, kind, name, sum(mentions)::BIGINT AS use_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(amount), 0) AS cost, coalesce(sum(total_order_amount), 0) AS gross_sales,
       cost / nullif(gross_sales, 0) AS cost_ratio
FROM per_row
JOIN numbered USING (row_id)
GROUP BY localMonth, kind, name
