"""Product-level sales reports built from the item fact.

All windows run over rows already aggregated by product, so the menu size bounds their partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    try_divide,
)

from tillbook.functions import variants
from tillbook.functions.money import sum_or_zero
from tillbook.functions.order_rules import is_completed
from tillbook.operators.items import BAG_SKU
from tillbook.operators.products import get_listed_products
from tillbook.support.joins import attach

UNMAPPED = "Unmapped"

_MEASURES = {
    "units": "items_quantity",
    "discount": "items_discount",
    "revenue": "items_total",
}


def top_products_per_outlet(item_fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by completed units per outlet and month.

    Ties are broken by ascending product code. Bag charges and items with no outlet, date or product
    code are excluded.
    """
    keys = ["storeId", "localMonth", "sic"]
    product_sales = (
        item_fact.filter(is_completed() & (col("sic") != BAG_SKU))
        .filter(col("storeId").isNotNull() & col("localMonth").isNotNull())
        .groupBy(*keys)
        .agg(*_sum_measures("units", "revenue"), _order_count())
    )
    rank_window = Window.partitionBy("storeId", "localMonth").orderBy(
        desc("units"), "sic"
    )
    return (
        product_sales.withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top_n)
        .select(
            "storeId",
            "localMonth",
            "product_rank",
            "sic",
            "units",
            "revenue",
            "order_count",
        )
    )


def category_monthly_sales(
    item_sales: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Aggregate completed sales by month, order type and category.

    Build ``item_sales`` without the product master, so duplicate listings aren't double-counted.
    """
    categories = (
        get_listed_products(product_master)
        .groupBy("sic")
        .agg(F.min("sic_category_1").alias("category"))
    )
    completed_sales = item_sales.filter(is_completed() & col("localMonth").isNotNull())
    return (
        attach(completed_sales, categories, "sic")
        .fillna({"category": UNMAPPED})
        .groupBy("localMonth", "orderType", "category")
        .agg(*_sum_measures(*_MEASURES), _order_count())
    )


def variant_mix(item_fact: DataFrame) -> DataFrame:
    """Aggregate completed items by product, variant ``attribute`` and ``choice``.

    The denominator of ``share`` is all of the product's rows, including those with a null choice.
    """
    attributes = list(variants.PHRASES)
    # Pre-aggregate by variant combination, so the unpivot multiplies fewer rows.
    combination_totals = (
        item_fact.filter(is_completed() & col("sic").isNotNull())
        .groupBy("sic", *attributes)
        .agg(count("*").alias("item_rows"), *_sum_measures("units"))
    )
    choice_totals = (
        combination_totals.unpivot(
            ["sic", "item_rows", "units"], attributes, "attribute", "choice"
        )
        .groupBy("sic", "attribute", "choice")
        .agg(F.sum("item_rows").alias("item_rows"), F.sum("units").alias("units"))
    )
    product_row_count = F.sum("item_rows").over(Window.partitionBy("sic", "attribute"))
    shares = choice_totals.withColumn("share", col("item_rows") / product_row_count)
    return shares.filter(col("choice").isNotNull())


def compute_bundle_mix(item_fact: DataFrame) -> DataFrame:
    """Aggregate completed sales by bundle and product, with each product's share of bundle units."""
    component_sales = (
        item_fact.filter(is_completed() & col("bundleItemId").isNotNull())
        .groupBy("bundleItemId", "sic")
        .agg(_order_count(), *_sum_measures(*_MEASURES))
    )
    bundle_units = F.sum("units").over(Window.partitionBy("bundleItemId"))
    return component_sales.withColumn("unit_share", try_divide("units", bundle_units))


def _sum_measures(*measures: str) -> list[Column]:
    return [sum_or_zero(_MEASURES[name]).alias(name) for name in measures]


def _order_count() -> Column:
    return count_distinct("refId").alias("order_count")
