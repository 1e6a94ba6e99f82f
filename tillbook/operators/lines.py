"""Enrich raw order lines with their roles and line-level discounts and promotions."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, posexplode, when

from tillbook.functions import json_lists, line_rules, reductions
from tillbook.functions.money import coalesce_zero
from tillbook.functions.reductions import SLOTS
from tillbook.support.joins import attach, union_by_name
from tillbook.support.skew import find_hot_keys

SLOT_AMOUNTS = tuple(f"disc_promo_amount_{slot}" for slot in SLOTS)
PROMO_AMOUNTS = (*SLOT_AMOUNTS, "disc_promo_amount_total")

# Amounts rolled up from modifiers to their product, and allocated from a bundle to its components.
AMOUNTS = (
    "subtotal",
    "total_order_amount",
    "tax_amount",
    "additional_charge",
    "discount_amount",
    "discount_order_amount",
    *PROMO_AMOUNTS,
)


def get_bundle_parent_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct bundle line ids as ``parent_order_detail_id``, to join to components."""
    bundles = lines.filter(line_rules.is_bundle())
    return bundles.select(
        col("order_detail_id").alias("parent_order_detail_id")
    ).distinct()


def find_missing_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct order ids in ``lines`` with no matching order. Null never matches."""
    all_ids = union_by_name(
        lines.select("order_id"), orders.select("order_id", lit(True).alias("found"))
    )
    distinct_ids = all_ids.groupBy("order_id").agg(F.max("found").alias("found"))
    return distinct_ids.filter("found IS NULL OR order_id IS NULL").select("order_id")


def line_roles(lines: DataFrame) -> DataFrame:
    """Assign each line a ``role``, and set ``is_component`` if its parent is a bundle in any order."""
    classified = lines.withColumn("role", line_rules.line_role())
    parents = get_bundle_parent_ids(lines).withColumn("under_bundle", lit(True))
    children = classified.filter(line_rules.has_parent())
    hot_keys = find_hot_keys(children, "parent_order_detail_id")
    # Half of all lines have no parent. They bypass the join, where they would be one hot key.
    flagged = union_by_name(
        attach(children, parents, "parent_order_detail_id", hot=hot_keys),
        classified.filter(~line_rules.has_parent()),
    )
    return flagged.select(
        "order_id",
        "order_detail_id",
        "sku",
        "product_name",
        "role",
        col("under_bundle").isNotNull().alias("is_component"),
    )


def with_promo_amounts(lines: DataFrame, by_role: bool = False) -> DataFrame:
    """Add ``PROMO_AMOUNTS``: slot n is the n-th discount plus the n-th promotion.

    For compatibility with the published item fact, a product's third slot excludes the discount,
    unless ``by_role`` is set and the line's ``role`` is component. The total includes every entry.
    """
    parsed_columns = {
        "_discounts": reductions.discount_amounts(),
        "_promotions": reductions.promotion_amounts(),
    }
    return (
        lines.withColumns(parsed_columns)
        .select("*", *_promo_amounts(by_role))
        .drop(*parsed_columns)
    )


def line_promo_amounts(lines: DataFrame) -> DataFrame:
    """Return each line's ids and ``PROMO_AMOUNTS``. The amounts are never null."""
    return with_promo_amounts(lines).select(
        "order_id", "order_detail_id", *PROMO_AMOUNTS
    )


def build_ranked_promo_lists(lines: DataFrame) -> DataFrame:
    """Build ``promos`` for each line: a JSON array of its effective reductions, largest first."""
    ranked_json = reductions.to_json_list(reductions.ranked_reductions())
    promos = when(reductions.may_have_reductions(), ranked_json).otherwise("[]")
    return lines.select("order_id", "order_detail_id", promos.alias("promos"))


def explode_promo_ranks(promo_lists: DataFrame) -> DataFrame:
    """Explode ``build_ranked_promo_lists`` output to one row per entry, ranked from 1 per line."""
    entries = posexplode(from_json("promos", reductions.RANKED_TYPE)).alias(
        "index", "entry"
    )
    return (
        promo_lists.filter(col("promos") != "[]")
        .select("order_id", "order_detail_id", entries)
        .select(
            "order_id",
            "order_detail_id",
            (col("index") + 1).alias("promo_rank"),
            "entry.*",
        )
    )


@cache
def _promo_amounts(by_role: bool) -> tuple[Column, ...]:
    def slot_amount(slot: int) -> Column:
        discount = get("_discounts", slot - 1)
        if slot == SLOTS[-1]:
            include_discount = ~line_rules.is_product()
            if by_role:
                include_discount |= col("role") == line_rules.COMPONENT
            discount = when(include_discount, discount)
        return coalesce_zero(discount) + coalesce_zero(get("_promotions", slot - 1))

    total = json_lists.sum_amounts(col("_discounts")) + json_lists.sum_amounts(
        col("_promotions")
    )
    amounts = zip([*map(slot_amount, SLOTS), total], PROMO_AMOUNTS, strict=True)
    return tuple(amount.alias(name) for amount, name in amounts)
