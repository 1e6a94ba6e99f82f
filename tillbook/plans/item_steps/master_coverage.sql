WITH sold AS (
    SELECT sic, count(*) AS item_rows, sum(total_order_amount) AS gross_amount
    FROM described_items
    GROUP BY ALL
),
listed AS (
    SELECT *, (SELECT count(*) FROM product_master m WHERE m.country = 'ID' AND m.sic = sold.sic)
              AS master_rows
    FROM sold
)
SELECT sic, CASE master_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'repeated' END AS coverage,
       master_rows, item_rows, gross_amount,
       if(master_rows > 1, gross_amount * (master_rows - 1), 0) AS inflated_amount
FROM listed
