"""Compute the statistics needed before joining lines, in one narrow pass over lines and orders."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from tillbook.functions import line_rules
from tillbook.functions.money import net_sum
from tillbook.support import skew
from tillbook.support.joins import union_by_name
from tillbook.support.scratch import materialize

# Maps each prorated line column to the order column that holds its total.
CHARGES = {
    "tax_amount": "total_tax_amount",
    "additional_charge": "total_additional_final_amount",
}


@dataclass(frozen=True)
class OrderStats:
    """Per-order charges to prorate, bundle join keys, and salt counts for hot keys.

    ``pools`` has a row per order id that has lines, with its number of ``order_rows`` and, for each
    charge, ``<charge>_weight`` (the sum of the line weights) and ``<charge>_pool`` (the sum of
    the order rows' totals).
    """

    pools: DataFrame
    bundles: DataFrame
    childless_bundles: DataFrame
    # Salt counts for hot order ids in order rows, lines and sold items, respectively.
    hot_orders: skew.SaltCounts
    hot_lines: skew.SaltCounts
    hot_items: skew.SaltCounts
    # Salt counts for hot ``link`` join keys in all lines and in bundle rows, respectively.
    hot_links: skew.SaltCounts
    hot_bundles: skew.SaltCounts
    # All steps keyed by order use the same number of tasks so they can reuse shuffles.
    tasks: int | None


def compute_order_stats(
    lines: DataFrame, orders: DataFrame, with_links: bool = True
) -> OrderStats:
    """Aggregate counts and sums by order and, if ``with_links`` is set, by bundle join key."""
    spark = lines.sparkSession
    order_entries = _order_entries(is_head=True)
    entries = union_by_name(
        lines.select("order_id", *CHARGES, inline(array(*_line_entries(with_links)))),
        orders.select(*CHARGES.values(), inline(array(*order_entries))),
    )
    grouped = (
        entries.filter("kind IS NOT NULL")
        .groupBy("kind", "key")
        .agg(*_stats_aggregates())
    )
    is_large = f"members + heads > {skew.MIN_HOT_ROWS}"
    is_bundle = "kind = 'link' AND heads > 0"
    counts = materialize(
        grouped.filter(f"kind = 'order' OR {is_large} OR {is_bundle}"), "census"
    )

    # Order ids may be hot in either table, and a line counts towards at most two bundle join keys.
    ranked = counts.filter(is_large).orderBy(expr("members + heads").desc())
    hashed = ranked.withColumn("hash", skew.key_hash("key"))
    largest_groups = hashed.take(4 * skew.max_hot_keys(spark) + 1)
    total_rows = max((row.members + row.heads for row in largest_groups), default=0)
    order_groups = [row for row in largest_groups if row.kind == "order"]
    link_groups = [row for row in largest_groups if row.kind == "link"]
    item_counts = Counter(
        {row.hash: row.members * max(row.heads, 1) for row in order_groups}
    )
    for row in link_groups:
        item_counts[row.holder] += row.members * row.heads

    def to_salt_counts(row_counts: dict[int, int]) -> skew.SaltCounts:
        return skew.compute_salt_counts(
            spark,
            ((key, min(n, total_rows)) for key, n in row_counts.items()),
            total_rows,
        )

    hot_lines = to_salt_counts({row.hash: row.members for row in order_groups})
    hot_links = to_salt_counts(
        {row.hash: row.members + row.heads for row in link_groups}
    )
    if with_links and hot_lines:
        # Duplicate product lines share an order id, so only count them if some order id is hot.
        join_key = line_rules.modifier_join_key("order_detail_id").alias("link")
        products = lines.filter(line_rules.is_product()).select(join_key)
        hot_links = {**hot_links, **skew.find_hot_keys(products, "link")}

    sum_columns = (
        f"{charge}_{suffix}" for charge in CHARGES for suffix in ("weight", "pool")
    )
    return OrderStats(
        pools=counts.filter("kind = 'order' AND members > 0").selectExpr(
            "key AS order_id", "heads AS order_rows", *sum_columns
        ),
        bundles=counts.filter(is_bundle).selectExpr("key AS link"),
        childless_bundles=counts.filter(f"{is_bundle} AND members = 0").selectExpr(
            "key AS link"
        ),
        hot_orders=to_salt_counts({row.hash: row.heads for row in order_groups}),
        hot_lines=hot_lines,
        hot_items=to_salt_counts(item_counts),
        hot_links=hot_links,
        hot_bundles=to_salt_counts({row.hash: row.heads for row in link_groups}),
        tasks=skew.tasks_for(spark, total_rows),
    )


def _entry(kind: str, key: Column, is_head: bool = False) -> Column:
    """Build a row's grouping entry. Heads are parents (orders, bundles); members are children."""
    return struct(
        lit(kind).alias("kind"), key.alias("key"), lit(is_head).alias("is_head")
    )


@cache
def _order_entries(is_head: bool) -> tuple[Column, ...]:
    return _entry("all", lit(""), is_head), _entry("order", col("order_id"), is_head)


@cache
def _line_entries(with_links: bool) -> tuple[Column, ...]:
    entries = _order_entries(is_head=False)
    if not with_links:
        return entries
    bundle_entry = _entry(
        "link", line_rules.bundle_join_key("order_detail_id"), is_head=True
    )
    component_entry = _entry(
        "link", line_rules.bundle_join_key("parent_order_detail_id")
    )
    return (
        *entries,
        when(line_rules.is_bundle(), bundle_entry),
        when(line_rules.has_parent(), component_entry),
    )


@cache
def _stats_aggregates() -> tuple[Column, ...]:
    is_head = col("is_head")
    is_order_entry = col("kind") == "order"
    return (
        count_if(~is_head).alias("members"),
        count_if(is_head).alias("heads"),
        F.min(when(is_head, skew.key_hash("order_id"))).alias("holder"),
        *(
            net_sum(when(is_order_entry, col(name))).alias(f"{name}_weight")
            for name in CHARGES
        ),
        *(
            F.sum(total_column).alias(f"{name}_pool")
            for name, total_column in CHARGES.items()
        ),
    )
