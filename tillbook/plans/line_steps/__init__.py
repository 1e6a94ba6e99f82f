"""Line-level transformations of the item fact, exposed as standalone queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import bundles, items, lines, modifiers, products, proration
from tillbook.sources.raw import RawTables
from tillbook.sources.warehouse import Warehouse


def line_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each order's tax and additional charge across its lines, replacing the POS values."""
    raw = RawTables(spark, data_dir)
    return proration.line_proration(raw.lines, raw.orders)


def line_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as a plain product, bundle or modifier, and flag lines within a bundle."""
    return lines.line_roles(RawTables(spark, data_dir).lines)


def line_promo_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three amount slots and a total from each line's discount and promotion lists."""
    return lines.line_promo_amounts(RawTables(spark, data_dir).lines)


def line_promo_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each line's effective discounts and promotions by descending amount.

    Also publishes ``line_promo_lists``, which contains every line with its ranking as a JSON array.
    """
    promo_lists = lines.build_ranked_promo_lists(RawTables(spark, data_dir).lines)
    return lines.explode_promo_ranks(
        Warehouse(spark, output_dir).publish("line_promo_lists", promo_lists)
    )


def modifier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's modifiers into one row of concatenated names and summed amounts."""
    raw = RawTables(spark, data_dir)
    return modifiers.roll_up_modifiers(raw.lines, raw.orders)


def bundle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's components with their quantity-weighted share of the bundle."""
    raw = RawTables(spark, data_dir)
    return items.build_bundle_components(raw.lines, raw.orders)


def bundle_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bundle promotions, naming GoFood's after the bundle and merging identical entries."""
    return bundles.bundle_promotions(RawTables(spark, data_dir).lines)


def line_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product lines to their categories, with one row per matching product master record."""
    raw = RawTables(spark, data_dir)
    return products.line_categories(raw.lines, raw.product_master)
