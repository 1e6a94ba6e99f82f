-- The filled columns of the item fact.
SELECT i.* FROM ordered_items i LEFT JOIN product_master m ON m.country = 'ID' AND m.sic = i.sic
