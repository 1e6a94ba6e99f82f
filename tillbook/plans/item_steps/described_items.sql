-- Each sold item with everything that is derived from it.
WITH sold AS (
    SELECT *, 0::DOUBLE AS tax_amount_include,
           disc_promo_amount_total * tax_percentage / nullif(100 + tax_percentage, 0)
               AS tax_disc_promo
    FROM product_items
    UNION ALL BY NAME
    SELECT *, 0::DOUBLE AS tax_disc_promo FROM bag_charge_items
),
searched AS (
    -- For each list of menu phrases, the one that starts earliest in the modifier names.
    SELECT *, list_transform([
        ['Iced', 'Hot', 'Whole Bean', 'Fine Grind'],
        ['Without Ice', 'Less Ice', 'Regular Ice', 'Extra Ice', 'Separate Ice', 'Ice'],
        ['Small', 'Regular', 'Large'],
        ['Fresh Milk', 'Oat Milk', 'Almond Milk', 'Soy Milk', 'Coconut Milk', 'Nonfat Milk'],
        ['Less Sugar', 'Normal Sugar', 'More Sugar', 'No Sugar'],
        ['Vanilla Syrup', 'Caramel Syrup', 'Honey Syrup', 'Aren Syrup', 'Butterscotch Syrup'],
        ['1 Shot', '2 Shots', 'Extra Shot'],
        ['Oreo', 'Whipped Cream', 'Caramel Sauce', 'Boba'],
        ['Arabica', 'Robusta', 'Blend'],
        ['Salted Foam', 'Cheese Foam', 'Seasalt Foam'],
        ['Vanilla', 'Caramel', 'Honey', 'No Flavour']
    ], lambda phrases: list_min([
        {place: instr(lower(mod_product_name), lower(phrase)), phrase: phrase}
        FOR phrase IN phrases IF contains(lower(mod_product_name), lower(phrase))
    ]).phrase) AS found
    FROM sold
)
SELECT *,
       sku[:7] AS sic,
       quantity AS items_quantity,
       total_order_amount - disc_promo_amount_total - tax_amount AS items_total,
       total_order_amount + tax_amount AS items_subTotal,
       tax_amount AS items_tax,
       regexp_replace(tax_percentage::VARCHAR, '\.0$', '') AS items_taxCode,
       disc_promo_amount_total AS items_discount,
       base_price AS items_unitPrice,
       coalesce(discount_list[1].discount_name, promotion_list[1].promotion_name) AS items_promoName1,
       coalesce(discount_list[2].discount_name, promotion_list[2].promotion_name) AS items_promoName2,
       coalesce(discount_list[3].discount_name, promotion_list[3].promotion_name) AS items_promoName3,
       COLUMNS('^disc_promo_amount_(\d)') AS "items_promoValue\1",
       coalesce(if(contains(mod_product_name, 'ICED/'), 'Iced', NULL),
                MAP {'-iced-': 'Iced', '-hot-': 'Hot'}[regexp_extract(lower(sku), '-iced-|-hot-')],
                found[1]) AS variantAvailablein,
       found[2] AS variantIce,
       coalesce(MAP {'-s': 'Small', '-r': 'Regular', '-l': 'Large'}[lower(sku)[-2:]], found[3])
           AS variantSize,
       found[4] AS variantMilkType,
       CASE WHEN contains(lower(mod_product_name), 'less sweet') THEN 'Less Sugar'
            WHEN contains(lower(mod_product_name), 'normal sweet') THEN 'Normal Sugar'
            WHEN contains(lower(mod_product_name), 'extra sweet') THEN 'More Sugar'
            ELSE found[5] END AS variantSugarLevel,
       found[6] AS variantExtraSyrup, found[7] AS variantExtraShot, found[8] AS variantTopping,
       found[9] AS variantBean, found[10] AS variantFoam, found[11] AS variantFlavour
FROM searched
