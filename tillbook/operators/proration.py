"""Prorate an order's tax and additional charge across its lines.

The line-level charges recorded by the POS are approximate, so they are used only as weights. Each
line gets ``weight / sum of the order's weights * the order's total``, or 0 if any input is null or
the weights sum to 0.

If an order id was loaded n times, the join yields n copies of each line, one per order row. The
sum of weights is also multiplied by n, so the order's charge is split across the duplicates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide

from tillbook.functions.money import coalesce_zero
from tillbook.operators.census import CHARGES, OrderStats, compute_order_stats
from tillbook.support.joins import attach, union_by_name


def prorate(lines: DataFrame, orders: DataFrame, stats: OrderStats) -> DataFrame:
    """Replace each line's charges with its prorated share of the order's charges.

    ``lines`` must be a subset of the lines used to compute ``stats``. Each line is returned once
    per order row, or once if the order is missing. The result includes the ``stats.pools`` columns.
    """
    # Add null rows for missing orders so both joins are inner and can split skew on either side.
    missing_orders = stats.pools.filter("order_rows = 0").select("order_id")
    order_rows = union_by_name(
        orders.select("order_id", *CHARGES.values()), missing_orders
    )
    join = partial(attach, how="inner", tasks=stats.tasks)
    orders_with_pools = join(order_rows, stats.pools, "order_id", hot=stats.hot_orders)
    joined = join(
        lines,
        orders_with_pools,
        "order_id",
        hot=stats.hot_lines,
        hot_in_other=stats.hot_orders,
    )
    return joined.withColumns(
        {
            charge: _prorated_share(col(charge), charge, total)
            for charge, total in CHARGES.items()
        }
    )


def prorate_sum(raw_sum: Column, amount_col: str) -> Column:
    """Convert a sum over raw lines to the equivalent sum over prorated lines, duplicates included.

    Proration is linear, so it can be applied after aggregation. Requires the order's pool columns.
    """
    if amount_col in CHARGES:
        return _prorated_share(raw_sum, amount_col, f"{amount_col}_pool")
    return raw_sum * _line_copy_count()


def line_proration(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all lines with prorated charges, keeping only the input columns."""
    stats = compute_order_stats(lines, orders, with_links=False)
    return prorate(lines, orders, stats).select(*lines.columns)


def _line_copy_count() -> Column:
    return expr("greatest(order_rows, 1)")


def _prorated_share(weight: Column, charge: str, total_col: str) -> Column:
    total_weight = col(f"{charge}_weight") * _line_copy_count()
    return coalesce_zero(try_divide(weight, total_weight) * col(total_col))
