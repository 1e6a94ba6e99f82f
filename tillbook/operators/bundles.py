"""Expand bundles into their components and allocate bundle amounts by quantity.

A component is any line whose parent is a bundle, even if it belongs to a different order.
Each duplicate bundle row duplicates its components, as the published item fact requires.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from tillbook.functions import line_rules, reductions
from tillbook.functions.line_rules import BUNDLE, COMPONENT
from tillbook.functions.money import net_sum, coalesce_zero
from tillbook.operators.census import OrderStats
from tillbook.operators.lines import AMOUNTS
from tillbook.support.joins import attach, union_by_name

_COMPONENT_COLUMNS = ("product_name", "modifier_product_sku", "quantity", *AMOUNTS)


def bundle_promotions(lines: DataFrame) -> DataFrame:
    """Explode each bundle row's rewritten promotion list into rows with a 1-based position."""
    entries = posexplode(reductions.bundle_promotion_entries()).alias("index", "entry")
    return (
        lines.filter(line_rules.is_bundle())
        .select("order_id", "order_detail_id", entries)
        .select(
            "order_id",
            "order_detail_id",
            (col("index") + 1).alias("position"),
            "entry.*",
        )
    )


def compute_component_shares(prorated_lines: DataFrame, stats: OrderStats) -> DataFrame:
    """Return the components among prorated sellable lines, with allocation factor ``bnd_factor``.

    Factors sum to 1 per bundle id. A factor is null if the quantity is null or the bundle's
    component quantities sum to 0.
    """
    return _with_allocation_factors(
        _filter_by_role(prorated_lines, COMPONENT), prorated_lines, stats
    )


def expand_bundles(prorated_lines: DataFrame, stats: OrderStats) -> DataFrame:
    """Return one item per bundle-component pair in the prorated sellable lines.

    A bundle without components is kept as a single item, but its amounts are not allocated.
    """
    # A placeholder component for each childless bundle allows an inner join, which can also be
    # salted on the component side.
    components = _filter_by_role(prorated_lines, COMPONENT).select(
        "link", "role", *_COMPONENT_COLUMNS
    )
    weighted_components = _with_allocation_factors(
        union_by_name(components, stats.childless_bundles), prorated_lines, stats
    )
    joined = attach(
        weighted_components.selectExpr(
            "link", "bnd_factor", *(f"{c} AS part_{c}" for c in _COMPONENT_COLUMNS)
        ),
        _filter_by_role(prorated_lines, BUNDLE),
        "link",
        how="inner",
        hot=stats.hot_links,
        hot_in_other=stats.hot_bundles,
    )
    return joined.withColumns(
        {
            "bundle_product_id": col("product_id"),
            "mod_product_name": col("product_name"),
            "mod_modifier_product_sku": col("part_modifier_product_sku"),
            "product_name": coalesce("part_product_name", "product_name"),
            "sku": coalesce("part_modifier_product_sku", "sku"),
            "quantity": coalesce("part_quantity", "quantity"),
            **{amount: _add_bundle_share(amount) for amount in AMOUNTS},
        }
    )


@cache
def _add_bundle_share(amount: str) -> Column:
    """Return the component's own amount plus its allocated share of the bundle amount."""
    return coalesce_zero(f"part_{amount}") + coalesce_zero(
        col("bnd_factor") * col(amount)
    )


def _filter_by_role(lines: DataFrame, *roles: str) -> DataFrame:
    return lines.filter(col("role").isin(*roles))


def _with_allocation_factors(
    components: DataFrame, prorated_lines: DataFrame, stats: OrderStats
) -> DataFrame:
    """Add ``bnd_factor`` and replicate each non-placeholder component once per bundle row."""
    is_component = col("role") == COMPONENT
    bundle_totals = (
        _filter_by_role(prorated_lines, BUNDLE, COMPONENT)
        .groupBy("link")
        .agg(
            count_if(~is_component).alias("bundle_rows"),
            net_sum(when(is_component, col("quantity"))).alias("total_quantity"),
        )
        .filter("bundle_rows > 0")
    )
    factor = try_divide("quantity", col("total_quantity") * col("bundle_rows"))
    copy_numbers = sequence(lit(1), when(is_component, col("bundle_rows")).otherwise(1))
    return attach(
        components, bundle_totals, "link", how="inner", hot=stats.hot_links
    ).select("*", factor.alias("bnd_factor"), explode(copy_numbers).alias("copy"))
