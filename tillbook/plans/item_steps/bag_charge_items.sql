SELECT order_id, 'Small Paper Bag' AS product_name, 'OTH0019' AS sku, 1::DOUBLE AS quantity,
       charge AS subtotal, charge AS total_order_amount, charge AS base_price,
       rate AS tax_percentage, charge * rate / 100 AS tax_amount_include,
       nil AS tax_amount, nil AS discount_amount, nil AS discount_order_amount,
       nil AS disc_promo_amount_total
FROM (SELECT order_id, sum(additional_charge) AS charge, max(tax_percentage) AS rate,
             0::DOUBLE AS nil
      FROM product_items GROUP BY order_id)
