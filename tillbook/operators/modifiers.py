"""Roll up modifiers (options such as milk, syrup or size) into their parent product."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, size, sort_array, when

from tillbook.functions import line_rules
from tillbook.functions.line_rules import MODIFIER
from tillbook.functions.money import coalesce_zero
from tillbook.operators.census import OrderStats, compute_order_stats
from tillbook.operators.lines import AMOUNTS, with_promo_amounts
from tillbook.operators.proration import prorate_sum
from tillbook.support.joins import attach

_TEXT_COLUMNS = ("product_name", "modifier_product_sku")
_AGGREGATED_COLUMNS = (*_TEXT_COLUMNS, *AMOUNTS)


def roll_up_modifiers(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate modifiers by order, parent and SKU into concatenated names and prorated sums."""
    modifiers = with_promo_amounts(lines.filter(~line_rules.is_product()))
    totals = _aggregate_modifiers(
        modifiers, "order_id", "parent_order_detail_id", "sku"
    )
    stats = compute_order_stats(lines, orders, with_links=False)
    totals_with_pools = attach(totals, stats.pools, "order_id", hot=stats.hot_lines)
    return totals_with_pools.withColumns(
        {f"mod_{amount}": _prorated_total(amount) for amount in AMOUNTS}
    ).select(*totals.columns)


def with_raw_totals(lines: DataFrame, join_key: Column, stats: OrderStats) -> DataFrame:
    """Roll up modifier lines into the non-modifier lines with the same order and ``join_key``.

    The modifiers' concatenated names and summed amounts are added as ``mod_<column>``. Lines are
    shuffled once, by order, and the downstream proration reuses that partitioning. If an order is
    too large for one task, a join replaces the window, because a join can be split across tasks.
    """
    is_modifier = col("role") == MODIFIER
    if stats.hot_lines:
        keyed_lines = lines.withColumn("link", join_key)
        totals = _aggregate_modifiers(keyed_lines.filter(is_modifier), "link")
        return attach(
            keyed_lines.filter(~is_modifier), totals, "link", hot=stats.hot_links
        )
    window = Window.partitionBy("order_id", "link")
    totals = {
        f"mod_{name}": _aggregate_column(name, when(is_modifier, col(name))).over(
            window
        )
        for name in _AGGREGATED_COLUMNS
    }
    repartitioned = lines.repartition(*filter(None, [stats.tasks, "order_id"]))
    lines_with_totals = repartitioned.withColumn("link", join_key).withColumns(totals)
    return _with_concatenated_texts(lines_with_totals.filter(~is_modifier))


def add_modifier_amounts(prorated: DataFrame) -> DataFrame:
    """Prorate the raw ``mod_<amount>`` totals and add them to each prorated product's amounts."""
    return prorated.withColumns(
        {amount: _add_modifier_total(amount) for amount in AMOUNTS}
    )


@cache
def _add_modifier_total(amount: str) -> Column:
    return coalesce_zero(amount) + coalesce_zero(_prorated_total(amount))


def _prorated_total(amount: str) -> Column:
    return prorate_sum(col(f"mod_{amount}"), amount)


def _aggregate_modifiers(modifiers: DataFrame, *keys: str) -> DataFrame:
    totals = (
        _aggregate_column(name, col(name)).alias(f"mod_{name}")
        for name in _AGGREGATED_COLUMNS
    )
    return _with_concatenated_texts(modifiers.groupBy(*keys).agg(*totals))


def _aggregate_column(name: str, value: Column) -> Column:
    """Sum an amount column, or collect a text column into a set bounded by the menu's options."""
    return collect_set(value) if name in _TEXT_COLUMNS else F.sum(value)


def _with_concatenated_texts(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {f"mod_{name}": _concat_sorted(f"mod_{name}") for name in _TEXT_COLUMNS}
    )


def _concat_sorted(array_column: str) -> Column:
    """Sort an array column and join its values with commas. Return null if it is empty."""
    return when(size(array_column) > 0, array_join(sort_array(array_column), ","))
