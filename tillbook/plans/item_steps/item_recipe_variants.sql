SELECT order_id, sku, mod_product_name, variantMilkType, variantSugarLevel, variantExtraSyrup,
       variantExtraShot, variantTopping, variantBean, variantFoam, variantFlavour
FROM described_items
