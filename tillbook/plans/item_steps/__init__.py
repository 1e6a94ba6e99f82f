"""Item-level transformations of the item fact, exposed as standalone queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.variants import RECIPE_PHRASES, SERVING_PHRASES
from tillbook.operators import items, products, promotions
from tillbook.sources.raw import RawTables


def plain_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sold item per non-bundle product, with its modifiers rolled up."""
    raw = RawTables(spark, data_dir)
    return items.build_plain_items(raw.lines, raw.orders)


def bundle_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sold item per bundle component, with its prorated share of the bundle amounts."""
    raw = RawTables(spark, data_dir)
    return items.build_bundle_items(raw.lines, raw.orders)


def bag_charge_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order's additional charge into a separate paper bag item."""
    return items.build_bag_charge_items(
        items.build_product_items(_load_priced_lines(spark, data_dir))
    )


def sold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plain, bundle and bag charge items, with the tax portion of their reductions."""
    return _load_sold_items(spark, data_dir, *items.PRODUCT_ITEM_SCHEMA)


def item_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sold item's quantity, subtotal, discount, tax, total, unit price and tax code."""
    return items.compute_item_amounts(
        _load_sold_items(spark, data_dir, "product_name", *items.MONEY_INPUTS)
    )


def item_promo_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three promotion names and values for each sold item."""
    return items.build_item_promo_slots(
        _load_sold_items(spark, data_dir, "product_name", *items.PROMO_INPUTS)
    )


def item_serving_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each sold item's serving variants: iced or hot, ice level and size."""
    return items.extract_item_variants(
        _load_sold_items(spark, data_dir, *items.VARIANT_INPUTS), *SERVING_PHRASES
    )


def item_recipe_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each sold item's milk, sugar, syrup, shots, topping, bean, foam and flavour."""
    return items.extract_item_variants(
        _load_sold_items(spark, data_dir, *items.VARIANT_INPUTS), *RECIPE_PHRASES
    )


def item_promo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum item-level discounts and promotions by order and name."""
    priced_lines = _load_priced_lines(spark, data_dir, "i_promotions", "i_discounts")
    return promotions.item_promo_totals(items.build_product_items(priced_lines))


def gofood_promo_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's promotion slots, replacing generic GoFood names with item-level names."""
    raw = RawTables(spark, data_dir)
    return promotions.build_order_promotions(raw.lines, raw.orders).drop(
        "promoAmountTotal"
    )


def master_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sold codes missing or duplicated in the product master, and the revenue affected."""
    sold_items_df = _load_sold_items(spark, data_dir, "total_order_amount")
    return products.master_coverage(
        sold_items_df, RawTables(spark, data_dir).product_master
    )


def _load_priced_lines(
    spark: SparkSession, data_dir: str, *columns: str
) -> items.PricedLines:
    raw = RawTables(spark, data_dir)
    return items.build_priced_lines(raw.lines, raw.orders, columns)


def _load_sold_items(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return items.build_sold_items(_load_priced_lines(spark, data_dir, *columns))
