"""Published schemas of the order fact and the item fact.

Dashboards depend on these column names, types and positions. The schemas also include fields that
the POS doesn't record, such as loyalty points and app versions; those columns are null.
"""

from __future__ import annotations

from tillbook.sources.schemas import Schema

_ORDER_SUMMARY: Schema = {
    "refId": "string",
    "invoiceNumber": "string",
    "storeId": "string",
    "customerRefId": "string",
    "phoneNumber": "string",
    "paymentMethod1": "string",
    "paymentMethod2": "string",
    "paymentMethod3": "string",
    "paymentMethod1_amount": "double",
    "paymentMethod2_amount": "double",
    "paymentMethod3_amount": "double",
    "paymentMethod": "string",
    "deliveryMethod": "string",
    "createdAt": "timestamp_ntz",
    "localTime": "timestamp_ntz",
    "localDate": "date",
    "localMonth": "string",
    "localWeek": "string",
    "subTotal": "double",
    "discount": "double",
    "total": "double",
    "tax": "double",
}

_PROMO_SLOTS: Schema = {
    "promoName1": "string",
    "promoName2": "string",
    "promoName3": "string",
    "promoValue1": "double",
    "promoValue2": "double",
    "promoValue3": "double",
}

_MILESTONES: Schema = {
    "created_1": "timestamp_ntz",
    "paid_2": "timestamp_ntz",
    "processed_3": "timestamp_ntz",
    "completed_4": "timestamp_ntz",
    "picked_up_5": "timestamp_ntz",
}

_APP_CONTEXT: Schema = {
    "estimated_pickup_time": "timestamp_ntz",
    "appVersionName": "string",
    "appVersionCode": "string",
    "financestoreid": "string",
    "lat": "double",
    "long": "double",
}

ORDER_FACT: Schema = {
    **_ORDER_SUMMARY,
    "actual_tax": "double",
    "orderStatus": "string",
    "nettSales": "double",
    "currency": "string",
    "useFlashPoint": "boolean",
    "flashPointAmountPaid": "double",
    "localCurrencyAmountPaid": "double",
    "orderNumber": "string",
    "paymentStatus": "string",
    "customerName": "string",
    "customerEmail": "string",
    "storeName": "string",
    "storeNameInternal": "string",
    "sh_storeId": "string",
    "orderType": "string",
    "coupon_applied": "string",
    "coupon_accepted": "string",
    **_PROMO_SLOTS,
    "challengeName": "string",
    "challengeLoyaltyReward": "double",
    "challengePointReward": "double",
    "getFlashPoint": "double",
    "getLoyaltyPoint": "double",
    "ledgerLoyaltyReward": "double",
    "ledgerPointReward": "double",
    "ledgerPointIssued": "double",
    "customerTier": "string",
    "totalPay": "double",
    "changeInCash": "double",
    "trx_numbers": "string",
    **_MILESTONES,
    "userPlatform": "string",
    "deliveryFee": "double",
    "smallOrderFee": "double",
    "deliveryDiscountFee": "double",
    "cleanhubDonationAmount": "double",
    **_APP_CONTEXT,
    "flashValuePaid": "double",
    "packagingFee": "double",
    "pointBefore": "double",
    "pointAfter": "double",
    "items_qty": "bigint",
    "vip_and_barista_qty": "bigint",
    "food_qty": "bigint",
}

ITEM_FACT: Schema = {
    **_ORDER_SUMMARY,
    "orderStatus": "string",
    "nettSales": "double",
    "refund": "double",
    "currency": "string",
    "useFlashPoint": "string",
    "flashPointAmountPaid": "double",
    "localCurrencyAmountPaid": "double",
    "orderNumber": "string",
    "paymentStatus": "string",
    "customerName": "string",
    "customerEmail": "string",
    "storeName": "string",
    "storeNameInternal": "string",
    "sh_storeId": "string",
    "orderType": "string",
    **_PROMO_SLOTS,
    "storehub_productId": "string",
    "flashapp_productId": "string",
    "storehubSKU": "string",
    "flashAppProductName": "string",
    "globalProductName": "string",
    "sic": "string",
    "sic_category_1": "string",
    "sic_category_2": "string",
    "sic_category_3": "string",
    "cupitem": "boolean",
    "items_quantity": "double",
    "items_total": "double",
    "items_subTotal": "double",
    "items_tax": "double",
    "items_taxCode": "string",
    "items_discount": "double",
    "items_unitPrice": "double",
    "items_promoName1": "string",
    "items_promoName2": "string",
    "items_promoName3": "string",
    "items_promoValue1": "double",
    "items_promoValue2": "double",
    "items_promoValue3": "double",
    **_MILESTONES,
    "userPlatform": "string",
    "variantAvailablein": "string",
    "variantIce": "string",
    "variantSize": "string",
    "variantMilkType": "string",
    "variantSugarLevel": "string",
    "variantExtraSyrup": "string",
    "variantExtraShot": "string",
    "variantTopping": "string",
    "variantBean": "string",
    "variantFoam": "string",
    "variantFlavour": "string",
    "items_deliveryFee": "double",
    "items_smallOrderFee": "double",
    "items_deliveryDiscountFee": "double",
    "items_orderAmount": "double",
    **_APP_CONTEXT,
    "bundleItemId": "string",
    "flashValuePaid": "double",
}
