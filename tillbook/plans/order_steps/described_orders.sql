-- Each order row with everything that is derived from it, in the forms of both facts.
SELECT o.*,
       customer_first_name || ' ' || customer_last_name AS customerName,
       order_date::DATE AS localDate,
       strftime(order_date, '%Y-%m') AS localMonth,
       strftime(order_date, '%G-%V') AS localWeek,
       coalesce(MAP {'grabfood': 'GrabFood - Delivery', 'shopeefood': 'ShopeeFood - Delivery',
                     'gofood': 'GoFood - Delivery'}[platform],
                payment_list[1].payment_type_name) AS paymentMethod1,
       payment_list[2].payment_type_name AS paymentMethod2,
       payment_list[3].payment_type_name AS paymentMethod3,
       payment_list[1].amount AS paymentMethod1_amount,
       payment_list[2].amount AS paymentMethod2_amount,
       payment_list[3].amount AS paymentMethod3_amount,
       coalesce(MAP {'wastage': 'Wastage', 'meal': 'Barista Drink & Snack (100%)'}[write_off],
                paymentMethod1) AS paymentMethod,
       if(contains(lower(order_type), 'delivery'), 'Delivery', 'Pick Up') AS deliveryMethod,
       upper(status) AS orderStatus,
       if(platform IS NULL, 'Offline', 'Delivery') AS orderType,
       if(regexp_matches(lower(concat_ws(' ', channel_detail, order_type)),
                         'grabfood|shopeefood|gofood'), 'Delivery', 'Offline') AS orderType_item,
       if(status = 'cancelled', 'CANCELLED', 'COMPLETED') AS paymentStatus,
       if(lower(status) = 'cancelled' OR upper(payment_status) = 'REFUNDED',
          'CANCELLED', 'COMPLETED') AS paymentStatus_item,
       total_order_amount + total_tax_amount + total_additional_final_amount AS gross,
       total_discount_amount + total_promotion_amount AS stated,
       list_sum([0, total_discount_amount, total_promotion_amount]) AS known,
       list_sum([0, total_additional_final_amount, total_tax_amount]) AS charges,
       channel_detail = 'gofood' AS gofood,
       stated * if(gofood, 1.11, 1) AS discount,
       if(gofood, promoAmountTotal, stated) AS discount_item,
       total_order_amount - if(gofood, coalesce(discount, 0), known) + charges AS total,
       total_order_amount - if(gofood, coalesce(discount_item, 0), known) + charges AS total_item
FROM parsed_orders o
LEFT JOIN order_promo_slots USING (order_id)
