"""Pivot an order's discounts and promotions into the item fact's three order-level slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    first,
    get,
    inline,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tillbook.functions import line_rules, order_rules, reductions
from tillbook.functions.reductions import SLOTS, item_reductions, listed_reductions


def build_order_promo_slots(orders: DataFrame) -> DataFrame:
    """Return the first three listed reductions and the overall total for each order that has any.

    If an order has multiple rows, entries at the same index are sorted by name, then amount.
    """
    exploded = posexplode(listed_reductions("name", "amount")).alias("index", "entry")
    entries = orders.select("order_id", exploded).select("order_id", "index", "entry.*")
    slot_columns = {
        f"{prefix}{slot}": _slot_value(slot, field)
        for slot in SLOTS
        for prefix, field in (("promoName", "name"), ("promoAmount", "amount"))
    }
    slots = (
        _assign_slots(entries, "index", "name", "amount")
        .groupBy("order_id")
        .agg(*(value.alias(name) for name, value in slot_columns.items()))
    )
    amounts = inline(listed_reductions("amount"))
    totals = (
        orders.select("order_id", _is_gofood_delivery().alias("on_gofood"), amounts)
        .groupBy("order_id")
        .agg(
            F.max("on_gofood").alias("gofood_flag"),
            F.sum("amount").alias("promoAmountTotal"),
        )
    )
    return totals.join(slots, "order_id", "left").select(
        "order_id", "gofood_flag", *slot_columns, "promoAmountTotal"
    )


def item_promo_totals(products: DataFrame) -> DataFrame:
    """Sum product item reductions by order and name, and rank them by name within each order."""
    totals = (
        products.select("order_id", inline(item_reductions("name", "amount")))
        .groupBy("order_id", "name")
        .agg(F.sum("amount").alias("total_amount"))
    )
    # Each window partition has one row per promotion name, however many items the order has.
    position = row_number().over(Window.partitionBy("order_id").orderBy("name"))
    return totals.select("order_id", position.alias("position"), "name", "total_amount")


def build_order_promotions(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute ``build_named_promo_slots`` directly from raw lines.

    Every product line's discount and promotion lists propagate to at least one item, so there is
    no need to build the items.
    """
    products = lines.filter(line_rules.is_product() & reductions.may_have_reductions())
    item_promos = products.withColumn("promotions", reductions.promotions_on_items())
    return build_named_promo_slots(
        item_promos.withColumnsRenamed(reductions.ITEM_LIST_COLUMNS), orders
    )


def build_named_promo_slots(item_promos: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the item fact's order-level promotion slots and ``promoAmountTotal``.

    GoFood uses the same name for all its promotions, so names from ``item_promos`` take precedence
    on its orders. On every channel, the third name falls back to the order's *second* name, for
    compatibility with published reports.
    """
    # collect_set deduplicates the names map-side. Wrapping them in a struct preserves nulls.
    names = sort_array(collect_set(struct("name")))["name"]
    item_promo_names = (
        item_promos.select("order_id", inline(item_reductions("name")))
        .groupBy("order_id")
        .agg(*(get(names, slot - 1).alias(f"itemName{slot}") for slot in SLOTS))
    )

    def resolve_promo_name(slot: int) -> Column:
        gofood_override = when(col("gofood_flag"), col(f"itemName{slot}"))
        return coalesce(gofood_override, col(f"promoName{min(slot, 2)}"))

    return (
        build_order_promo_slots(orders)
        .join(item_promo_names, "order_id", "left")
        .select(
            "order_id",
            *(resolve_promo_name(slot).alias(f"promoName{slot}") for slot in SLOTS),
            *(col(f"promoAmount{slot}").alias(f"promoValue{slot}") for slot in SLOTS),
            "promoAmountTotal",
        )
    )


def _is_gofood_delivery() -> Column:
    return col("channel").eqNullSafe("food_delivery") & order_rules.is_gofood()


def _assign_slots(entries: DataFrame, *order_by: str) -> DataFrame:
    """Rank each order's entries as ``slot`` and keep the first three.

    Spark applies the limit before the shuffle, so each task emits at most three entries per order.
    """
    slot = row_number().over(Window.partitionBy("order_id").orderBy(*order_by))
    return entries.withColumn("slot", slot).filter(col("slot") <= len(SLOTS))


def _slot_value(slot: int, field: str) -> Column:
    return first(when(col("slot") == slot, col(field)), ignorenulls=True)
