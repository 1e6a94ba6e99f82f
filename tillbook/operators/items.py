"""Sold items: plain products with their modifiers, bundle components and bag charges."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    try_divide,
    when,
    zip_with,
)

from tillbook.functions import json_lists, line_rules, reductions
from tillbook.functions.line_rules import BUNDLE, COMPONENT, MODIFIER, PLAIN
from tillbook.functions.reductions import ITEM_LIST_COLUMNS, SLOTS
from tillbook.functions.variants import variant
from tillbook.operators import bundles, modifiers
from tillbook.operators.census import CHARGES, OrderStats, compute_order_stats
from tillbook.operators.lines import AMOUNTS, SLOT_AMOUNTS, with_promo_amounts
from tillbook.operators.proration import prorate
from tillbook.sources.schemas import Schema, conform_to_schema
from tillbook.support.joins import bloom_filter, union_by_name
from tillbook.support.scratch import materialize

# The product used to report an order's additional charge.
BAG_NAME = "Small Paper Bag"
BAG_SKU = "OTH0019"

PRODUCT_ITEM_SCHEMA: Schema = {
    "order_id": "string",
    "product_id": "string",
    "bundle_product_id": "string",
    "product_name": "string",
    "product_generic_name": "string",
    "mod_product_name": "string",
    "mod_modifier_product_sku": "string",
    "sku": "string",
    "quantity": "double",
    **dict.fromkeys(AMOUNTS, "double"),
    "tax_percentage": "double",
    "base_price": "double",
    "i_promotions": "string",
    "i_discounts": "string",
}

SOLD_ITEM_COLUMNS = (
    "order_id",
    "product_id",
    "product_name",
    "product_generic_name",
    "mod_product_name",
    "sku",
    "quantity",
    "subtotal",
    "total_order_amount",
    "tax_amount",
    "tax_amount_include",
    "additional_charge",
    "discount_amount",
    "discount_order_amount",
    "disc_promo_amount_total",
    "tax_disc_promo",
    *SLOT_AMOUNTS,
    "tax_percentage",
    "base_price",
    "i_promotions",
    "i_discounts",
    "mod_modifier_product_sku",
    "bundle_product_id",
)

# Input columns for the published amounts, promotion slots and variants.
MONEY_INPUTS = (
    "total_order_amount",
    "tax_amount",
    "disc_promo_amount_total",
    "base_price",
)
PROMO_INPUTS = ("i_promotions", "i_discounts", *SLOT_AMOUNTS)
VARIANT_INPUTS = ("product_name", "mod_product_name")

_PRICED_LINE_SCHEMA = {
    **PRODUCT_ITEM_SCHEMA,
    **dict.fromkeys(("role", "link", "modifier_product_sku"), "string"),
}
_REQUIRED_COLUMNS = (
    "order_id",
    "role",
    "link",
    "sku",
    "modifier_product_sku",
    "quantity",
    "additional_charge",
    "tax_percentage",
)
_PARENT_ID_COLUMN = "parent_order_detail_id"


@dataclass(frozen=True)
class PricedLines:
    """Materialized plain items, bundles and components, tagged by ``role``, with order stats."""

    rows: DataFrame
    census: OrderStats


def build_sellable_lines(lines: DataFrame, stats: OrderStats, *roles: str) -> DataFrame:
    """Return one row per line and matching role in ``roles``, with the line's modifier totals.

    A modifier matches a plain product only on order, parent id and exact SKU. Unmatched modifiers
    are dropped; ``audits.dropped_lines`` lists them. Bundles and their components share the
    join key ``link``, and a nested bundle appears in both roles.

    Components may include a few Bloom filter false positives; the join to the bundles drops them.
    """
    role = col("role")
    is_child = line_rules.has_parent()
    classified = (
        lines.filter(line_rules.is_product() | (is_child & col("sku").isNotNull()))
        .withColumn("role", line_rules.line_role())
        .filter(role.isin(*roles, MODIFIER) if PLAIN in roles else role.isin(*roles))
    )
    if COMPONENT in roles:
        children = lines.filter(is_child).withColumn(
            "link", line_rules.bundle_join_key(_PARENT_ID_COLUMN)
        )
        components = bloom_filter(children, stats.bundles).drop("link")
        classified = classified.unionByName(
            components.withColumn("role", lit(COMPONENT))
        )
    enriched = with_promo_amounts(classified, by_role=True).withColumns(
        _shuffle_columns()
    )
    join_key = when(role.isin(PLAIN, MODIFIER), line_rules.modifier_join_key("head_id"))
    join_key = join_key.otherwise(line_rules.bundle_join_key("head_id"))
    sellable = modifiers.with_raw_totals(enriched, join_key, stats).drop("head_id")
    return sellable.withColumn("link", when(role != PLAIN, col("link")))


def build_plain_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one item per prorated non-bundle product, including its modifiers' amounts."""
    return _conform_to_schema(
        _price_lines(lines, orders, compute_order_stats(lines, orders), PLAIN),
        PRODUCT_ITEM_SCHEMA,
    )


def build_bundle_components(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each bundle's prorated components, with their share of it in ``bnd_factor``."""
    id_columns = ("order_id", "order_detail_id", _PARENT_ID_COLUMN)
    line_columns = (
        *id_columns,
        "modifier_product_sku",
        "product_name",
        "quantity",
        "total_order_amount",
        *CHARGES,
    )
    stats = compute_order_stats(lines, orders)
    prorated = prorate(
        build_sellable_lines(lines, stats, BUNDLE, COMPONENT), orders, stats
    )
    bundle_lines = prorated.select("role", "link", *line_columns)
    shares = bundles.compute_component_shares(
        materialize(bundle_lines, "bundle-lines"), stats
    )
    return shares.select(*line_columns, "bnd_factor")


def build_bundle_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one item per bundle and component.

    Name, SKU and quantity come from the component. Product id, tax rate, unit price and the
    discount and promotion lists come from the bundle, whose name goes in ``mod_product_name``.
    """
    return _expand_bundle_items(
        build_priced_lines(lines, orders, roles=(BUNDLE, COMPONENT))
    )


def build_priced_lines(
    lines: DataFrame,
    orders: DataFrame,
    columns: Iterable[str] = PRODUCT_ITEM_SCHEMA,
    roles: Iterable[str] = (PLAIN, BUNDLE, COMPONENT),
) -> PricedLines:
    """Build fully priced plain items, and prorated bundles and components.

    This is the expensive stage of the item pipeline. Bundles and bag charges both reuse it, so it
    is materialized once. Spark can't prune columns through a materialized result, so callers pass
    the item ``columns`` they will read, and unneeded columns are left null.
    """
    stats = compute_order_stats(lines, orders)
    schema = {
        name: _PRICED_LINE_SCHEMA[name] for name in (*_REQUIRED_COLUMNS, *columns)
    }
    materialized = materialize(
        _conform_to_schema(_price_lines(lines, orders, stats, *roles), schema),
        "priced-lines",
    )
    return PricedLines(conform_to_schema(materialized, _PRICED_LINE_SCHEMA), stats)


def build_product_items(priced: PricedLines) -> DataFrame:
    """Union plain items with expanded bundles, materializing the latter for reuse by bag charges."""
    plain_items = conform_to_schema(
        priced.rows.filter(col("role") == PLAIN), PRODUCT_ITEM_SCHEMA
    )
    return plain_items.union(materialize(_expand_bundle_items(priced), "bundle-items"))


def build_bag_charge_items(products: DataFrame) -> DataFrame:
    """Build one bag item per order in ``products``, priced at its additional charge, even if 0."""
    charge = col("charge")
    tax_rate = col("tax_percentage")
    zero_columns = (
        "tax_amount",
        "discount_amount",
        "discount_order_amount",
        "disc_promo_amount_total",
    )
    order_charges = products.groupBy("order_id").agg(
        F.sum("additional_charge").alias("charge"),
        F.max(tax_rate).alias("tax_percentage"),
    )
    return order_charges.select(
        "order_id",
        lit(BAG_NAME).alias("product_name"),
        lit(BAG_SKU).alias("sku"),
        lit(1.0).alias("quantity"),
        *(
            charge.alias(name)
            for name in ("subtotal", "total_order_amount", "base_price")
        ),
        tax_rate,
        (charge * tax_rate / 100).alias("tax_amount_include"),
        *(lit(0.0).alias(name) for name in zero_columns),
    )


def build_products_and_bags(priced: PricedLines) -> tuple[DataFrame, DataFrame]:
    """Return product items and bag items, each with the tax portion of its reductions."""
    products = build_product_items(priced)
    reduction = col("disc_promo_amount_total")
    pre_tax_reduction = try_divide(reduction, col("tax_percentage") / 100 + 1)
    return (
        products.withColumns(
            {
                "tax_amount_include": lit(0.0),
                "tax_disc_promo": reduction - pre_tax_reduction,
            }
        ),
        build_bag_charge_items(products).withColumn("tax_disc_promo", lit(0.0)),
    )


def build_sold_items(priced: PricedLines) -> DataFrame:
    """Union all product items and bag items."""
    return union_by_name(*build_products_and_bags(priced)).select(*SOLD_ITEM_COLUMNS)


def tax_code() -> Column:
    """Format the tax rate as a string. Adding 0 keeps negative zero from printing as "-0"."""
    return expr(
        "format_number(tax_percentage + 0, '0.#################') AS items_taxCode"
    )


@cache
def money_columns() -> tuple[Column, ...]:
    """Return the published item amounts. Item totals subtract tax, whereas order totals add it."""
    gross_amount = col("total_order_amount")
    tax = col("tax_amount")
    reduction = col("disc_promo_amount_total")
    return (
        col("quantity").alias("items_quantity"),
        (gross_amount - reduction - tax).alias("items_total"),
        (gross_amount + tax).alias("items_subTotal"),
        tax.alias("items_tax"),
        tax_code(),
        reduction.alias("items_discount"),
        col("base_price").alias("items_unitPrice"),
    )


def with_promo_names(items: DataFrame) -> DataFrame:
    """Add ``promo_names``: the discount name at each index, falling back to the promotion name."""
    names = zip_with(
        json_lists.entries("i_discounts", "discount_name"),
        json_lists.entries("i_promotions", "promotion_name"),
        lambda discount, promotion: coalesce(
            discount["discount_name"], promotion["promotion_name"]
        ),
    )
    return items.withColumn("promo_names", names)


@cache
def promo_slot_columns() -> tuple[Column, ...]:
    """Return the published item promotion slot columns. Requires ``with_promo_names``."""
    return (
        *(
            get("promo_names", slot - 1).alias(f"items_promoName{slot}")
            for slot in SLOTS
        ),
        *(
            col(f"disc_promo_amount_{slot}").alias(f"items_promoValue{slot}")
            for slot in SLOTS
        ),
    )


def compute_item_amounts(items: DataFrame) -> DataFrame:
    """Compute the published amounts for the output of ``build_sold_items``."""
    return items.select("order_id", "sku", "product_name", *money_columns())


def build_item_promo_slots(items: DataFrame) -> DataFrame:
    """Build the published promotion slots for sold items. The slots are null for bag items."""
    return with_promo_names(items).select(
        "order_id", "sku", "product_name", *promo_slot_columns()
    )


def extract_item_variants(items: DataFrame, *variant_names: str) -> DataFrame:
    """Extract the given variant columns from the output of ``build_sold_items``."""
    return items.select(
        "order_id", "sku", "mod_product_name", *map(variant, variant_names)
    )


@cache
def _shuffle_columns() -> dict[str, Column]:
    """Return the columns to shuffle: a single id, and product attributes nulled for modifiers."""
    role = col("role")
    names = (
        "product_id",
        "product_generic_name",
        "quantity",
        "base_price",
        "tax_percentage",
    )
    attributes = {name: col(name) for name in (*names, "discounts")}
    attributes["promotions"] = reductions.promotions_on_items()
    head_id = when(role.isin(PLAIN, BUNDLE), col("order_detail_id")).otherwise(
        col(_PARENT_ID_COLUMN)
    )
    return {
        "head_id": head_id,
        **{name: when(role != MODIFIER, attributes[name]) for name in attributes},
    }


def _price_lines(
    lines: DataFrame, orders: DataFrame, stats: OrderStats, *roles: str
) -> DataFrame:
    prorated = prorate(build_sellable_lines(lines, stats, *roles), orders, stats)
    return modifiers.add_modifier_amounts(prorated)


def _expand_bundle_items(priced: PricedLines) -> DataFrame:
    return conform_to_schema(
        bundles.expand_bundles(priced.rows, priced.census), PRODUCT_ITEM_SCHEMA
    )


def _conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    return conform_to_schema(df.withColumnsRenamed(ITEM_LIST_COLUMNS), schema)
