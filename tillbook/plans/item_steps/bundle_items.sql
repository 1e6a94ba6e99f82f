SELECT * EXCLUDE (role, discount_list, promotion_list) FROM product_items WHERE role = 'bundle'
