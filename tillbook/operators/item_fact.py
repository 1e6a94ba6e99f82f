"""The item fact: one row per sold item, in the published 95-column schema."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillbook.functions import line_rules, order_rules, variants
from tillbook.functions.money import CURRENCY
from tillbook.functions.reductions import SLOTS
from tillbook.operators import items
from tillbook.operators.census import OrderStats
from tillbook.operators.orders import (
    money_columns_item_form,
    shared_fact_columns,
    with_payments,
)
from tillbook.operators.products import replicate_per_listing
from tillbook.operators.promotions import build_named_promo_slots
from tillbook.sources.fact_schemas import ITEM_FACT
from tillbook.sources.schemas import conform_to_schema
from tillbook.support.joins import attach
from tillbook.support.session import get_till_system

# Output columns that have the same value on every row.
CONSTANT_COLUMNS = {
    "currency": CURRENCY,
    "refund": 0.0,
    "useFlashPoint": "N",
    "flashPointAmountPaid": 0.0,
}

# Output columns that copy another column, as alias -> source.
COLUMN_ALIASES = {
    "orderNumber": "invoiceNumber",
    "storeNameInternal": "storeName",
    "localCurrencyAmountPaid": "nettSales",
    "flashapp_productId": "storehub_productId",
    "flashAppProductName": "globalProductName",
    "storehubSKU": "sic",
}

_SALES_INPUTS = ("product_id", "product_name", *items.MONEY_INPUTS)


def item_fact(
    lines: DataFrame, orders: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Build the item fact, with one row per sold item, order row and product master listing."""
    input_columns = (*_SALES_INPUTS, *items.PROMO_INPUTS, *items.VARIANT_INPUTS)
    priced = items.build_priced_lines(lines, orders, input_columns)
    promo_slots = build_named_promo_slots(
        priced.rows.filter(col("role") != line_rules.COMPONENT), orders
    )
    # Compute the variants in the same projection as the JSON parsing, which Spark compiles
    # separately. Fused with the join, they would generate a method too large to JIT-compile.
    items_with_variants = items.build_sold_items(priced).select(
        "*", *map(variants.variant, variants.PHRASES)
    )
    sold_items = items.with_promo_names(items_with_variants).select(
        *_item_columns(), *items.promo_slot_columns(), *variants.PHRASES
    )
    stats = priced.census
    orders_with_promos = attach(
        with_payments(orders),
        promo_slots,
        "order_id",
        hot=stats.hot_orders,
        tasks=stats.tasks,
    )
    slot_columns = (
        f"{prefix}{slot}" for prefix in ("promoName", "promoValue") for slot in SLOTS
    )
    headers = orders_with_promos.select(
        *_order_columns(), *money_columns_item_form(), *slot_columns
    )
    fact_rows = replicate_per_listing(
        _join_order_headers(sold_items, headers, stats), product_master
    )
    constants = {
        **CONSTANT_COLUMNS,
        "userPlatform": get_till_system(orders.sparkSession),
    }
    fact = fact_rows.select(
        "*",
        *(col(source).alias(name) for name, source in COLUMN_ALIASES.items()),
        *(lit(value).alias(name) for name, value in constants.items()),
    )
    return conform_to_schema(fact, ITEM_FACT)


def item_sales(
    lines: DataFrame,
    orders: DataFrame,
    product_master: DataFrame | None = None,
    with_variants: bool = False,
) -> DataFrame:
    """Build the item fact's rows with only the product, order and amount columns.

    This costs about half as much as the full fact and covers what most reports read. Without
    ``product_master``, rows are not replicated for duplicate listings.
    """
    input_columns = _SALES_INPUTS
    output_columns = _item_columns()
    if with_variants:
        input_columns += items.VARIANT_INPUTS
        output_columns += tuple(map(variants.variant, variants.PHRASES))
    priced = items.build_priced_lines(lines, orders, input_columns)
    headers = with_payments(orders).select(*_order_columns())
    sales = _join_order_headers(
        items.build_sold_items(priced).select(*output_columns), headers, priced.census
    )
    return (
        sales
        if product_master is None
        else replicate_per_listing(sales, product_master)
    )


def _join_order_headers(
    sold_items: DataFrame, headers: DataFrame, stats: OrderStats
) -> DataFrame:
    # Force a sort-merge join, as both sides grow with order volume. The files compress so well
    # that Spark would underestimate their size and broadcast hundreds of thousands of wide rows.
    headers = headers.hint("merge")
    return attach(
        sold_items,
        headers,
        "refId",
        how="inner",
        hot=stats.hot_items,
        hot_in_other=stats.hot_orders,
        tasks=stats.tasks,
    )


@cache
def _item_columns() -> tuple[Column, ...]:
    return (
        col("order_id").alias("refId"),
        line_rules.product_code().alias("sic"),
        col("product_id").alias("storehub_productId"),
        col("product_name").alias("globalProductName"),
        col("bundle_product_id").alias("bundleItemId"),
        *items.money_columns(),
    )


@cache
def _order_columns() -> tuple[Column, ...]:
    return (
        *shared_fact_columns(),
        order_rules.item_payment_status().alias("paymentStatus"),
        order_rules.order_type_item_form().alias("orderType"),
        col("total_shipping_amount").alias("items_deliveryFee"),
    )
