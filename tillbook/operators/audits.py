"""Audit amounts that are dropped or inconsistent between the raw tables and the fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from tillbook.functions import json_lists, line_rules, order_rules, reductions
from tillbook.functions.money import is_material, net_sum, coalesce_zero, round_to_cents
from tillbook.functions.reductions import SLOTS
from tillbook.operators.census import CHARGES
from tillbook.operators.lines import get_bundle_parent_ids, find_missing_orders
from tillbook.operators.orders import explode_embedded_lines, with_promo_total
from tillbook.support.joins import (
    attach,
    anti_join,
    semi_join,
    bloom_filter,
    union_by_name,
)
from tillbook.support.scratch import materialize
from tillbook.support.skew import SaltCounts, increase_salt_counts, find_hot_keys

# Maps each prorated charge column to its label in the audit output.
CHARGE_KINDS = {"tax_amount": "tax", "additional_charge": "additional_charge"}

_PARENT_ID_COLUMN = "parent_order_detail_id"


def fact_rule_differences(orders: DataFrame) -> DataFrame:
    """Return order rows whose status, type, discount or total differs between the fact tables."""
    stated_reductions = order_rules.uplifted_reductions()
    promo_total = col("promoAmountTotal")
    row_level_columns = {
        "paymentStatus": order_rules.payment_status(),
        "paymentStatus_item": order_rules.item_payment_status(),
        "orderType": order_rules.order_type(),
        "orderType_item": order_rules.order_type_item_form(),
        "discount": order_rules.discount(stated_reductions),
        "total": order_rules.net_total(stated_reductions),
    }
    comparison = with_promo_total(orders.withColumns(row_level_columns)).withColumns(
        {
            "discount_item": order_rules.discount(promo_total),
            "total_item": order_rules.net_total(promo_total),
        }
    )
    amount_columns = ("discount", "total")
    compared_columns = ("paymentStatus", "orderType", *amount_columns)

    def differs(name: str) -> Column:
        order_value = col(name)
        item_value = col(f"{name}_item")
        unequal = ~order_value.eqNullSafe(item_value)
        return (
            coalesce(is_material(order_value - item_value), unequal)
            if name in amount_columns
            else unequal
        )

    return comparison.select(
        col("order_id").alias("refId"),
        concat_ws(",", *(when(differs(name), name) for name in compared_columns)).alias(
            "differing"
        ),
        *(f"{name}{suffix}" for name in compared_columns for suffix in ("", "_item")),
    ).filter(col("differing") != "")


def dropped_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return lines whose amounts are missing from the item fact, with the first matching reason.

    Bundle components are excluded: their amounts are attributed to the bundle, regardless of their
    own order id. Two narrow aggregations find the affected orders, so only their lines are joined.
    """
    parent_keys = ("order_id", _PARENT_ID_COLUMN)
    missing_orders = materialize(find_missing_orders(lines, orders), "missing-orders")
    candidate_lines = bloom_filter(
        lines, materialize(_find_orders_with_orphan_modifiers(lines), "doubtful-orders")
    )
    salt_counts = increase_salt_counts(
        find_hot_keys(lines, "order_id", _PARENT_ID_COLUMN)
    )
    parent_salt_counts = (
        increase_salt_counts(find_hot_keys(lines, parent_keys, (*parent_keys, "sku")))
        if salt_counts
        else {}
    )
    bundle_salt_counts = find_hot_keys(
        lines.filter(line_rules.is_bundle()), "order_detail_id"
    )
    flagged_lines = union_by_name(
        _find_empty_bundles(lines, bundle_salt_counts),
        _find_orphan_modifiers(candidate_lines, parent_salt_counts),
    )
    flagged_with_order = anti_join(
        flagged_lines, missing_orders, nulls_match=True, hot=salt_counts
    )
    orphan_lines = semi_join(
        bloom_filter(lines, missing_orders),
        missing_orders,
        nulls_match=True,
        hot=salt_counts,
    )
    dropped_lines = union_by_name(
        orphan_lines.withColumn("reason", lit("no_order")), flagged_with_order
    )
    return anti_join(
        dropped_lines, get_bundle_parent_ids(lines), hot=salt_counts
    ).select(
        "order_id",
        "order_detail_id",
        "sku",
        "reason",
        col("total_order_amount").alias("amount"),
    )


def unallocated_charges(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each order row's tax or additional charge that has no line weights to prorate by."""
    weights = lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        *(net_sum(charge).alias(charge) for charge in CHARGES),
    )
    charges = array(
        *(
            struct(
                lit(CHARGE_KINDS[charge]).alias("kind"),
                col(total_column).alias("amount"),
                coalesce_zero(charge).alias("weight"),
            )
            for charge, total_column in CHARGES.items()
        )
    )
    charged_orders = orders.filter(greatest(*map(F.abs, CHARGES.values())) > 0)
    reason = when(col("line_count").isNull(), "no_lines").otherwise("no_weight")
    return (
        attach(
            charged_orders,
            weights,
            "order_id",
            hot=find_hot_keys(charged_orders, "order_id"),
        )
        .select("order_id", "line_count", inline(charges))
        .filter((col("amount") != 0) & (col("weight") == 0))
        .withColumns({"reason": reason, "line_count": coalesce_zero("line_count")})
        .select("order_id", "kind", "amount", "reason", "line_count")
    )


def embedded_lines_check(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return product lines found in the order's embedded list or the line table, but not both."""
    line_keys = ("order_id", "order_detail_id")
    combined_lines = union_by_name(
        explode_embedded_lines(orders, "order_detail_id")
        .dropna()
        .withColumn("listed", lit(True)),
        lines.filter(line_rules.is_product()).select(
            *line_keys, lit(False).alias("listed")
        ),
    )
    unmatched_lines = (
        combined_lines.groupBy(*line_keys)
        .agg(F.min("listed").alias("only_listed"), F.max("listed").alias("ever_listed"))
        .filter(col("only_listed") | ~col("ever_listed"))
    )
    existing_orders = orders.select("order_id", lit(True).alias("has_order")).distinct()
    problem = (
        when(col("only_listed"), "not_stored")
        .when(col("has_order"), "not_listed")
        .otherwise("no_order")
    )
    return attach(unmatched_lines, existing_orders, "order_id").select(
        *line_keys, problem.alias("problem")
    )


def payment_balance_check(orders: DataFrame) -> DataFrame:
    """Return uncancelled orders whose payments don't match the total or overflow the fact slots."""

    def summarize_payments(amounts: Column) -> Column:
        overflow_amounts = F.filter(amounts, lambda _, position: position >= len(SLOTS))
        return struct(
            size(amounts).cast("bigint").alias("payment_count"),
            json_lists.sum_amounts(amounts).alias("paid"),
            json_lists.sum_amounts(overflow_amounts).alias("beyond_slots"),
        )

    # Summarizing inside a generator prevents the filter below from re-parsing the JSON.
    payments = transform(
        array(json_lists.entries("transactions", "amount")["amount"]),
        summarize_payments,
    )
    balance = col("paid") - coalesce_zero("total_amount")
    return (
        orders.filter(~order_rules.is_cancelled())
        .select("order_id", "outlet_id", "total_amount", inline(payments))
        .filter(is_material(balance) | is_material("beyond_slots"))
        .select(
            "order_id",
            "outlet_id",
            "payment_count",
            "total_amount",
            "paid",
            "beyond_slots",
            round_to_cents(balance).alias("balance"),
        )
    )


def promo_totals_check(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order rows whose stated, order-list and line-list reduction totals don't all match."""
    amounts = explode(
        concat(reductions.discount_amounts(), reductions.promotion_amounts())
    )
    line_totals = (
        lines.select("order_id", amounts.alias("amount"))
        .groupBy("order_id")
        .agg(F.sum("amount").alias("line_amount"))
    )
    order_totals = orders.select(
        "order_id",
        "channel_detail",
        order_rules.reductions_or_zero().alias("stated_amount"),
        reductions.listed_total().alias("listed_amount"),
    )
    amount_columns = ("stated_amount", "listed_amount", "line_amount")
    return (
        attach(
            order_totals, line_totals, "order_id", hot=find_hot_keys(orders, "order_id")
        )
        .withColumn("line_amount", coalesce_zero("line_amount"))
        .filter(is_material(greatest(*amount_columns) - least(*amount_columns)))
    )


def _find_empty_bundles(lines: DataFrame, salt_counts: SaltCounts) -> DataFrame:
    non_empty_ids = (
        bloom_filter(
            lines.filter(line_rules.has_parent()), get_bundle_parent_ids(lines)
        )
        .groupBy(col(_PARENT_ID_COLUMN).alias("order_detail_id"))
        .agg(net_sum("quantity").alias("units"))
        .filter(col("units") != 0)
        .select("order_detail_id")
    )
    empty_bundles = anti_join(
        lines.filter(line_rules.is_bundle()), non_empty_ids, hot=salt_counts
    )
    return empty_bundles.withColumn("reason", lit("empty_bundle"))


def _find_orders_with_orphan_modifiers(lines: DataFrame) -> DataFrame:
    """Return the ids of orders with a modifier whose parent id and SKU match no product line."""
    product_line_id = when(line_rules.is_product(), col("order_detail_id")).otherwise(
        col(_PARENT_ID_COLUMN)
    )
    return (
        lines.groupBy("order_id", product_line_id.alias("head"), "sku")
        .agg(
            count("product_modifier_id").alias("modifiers"), count("*").alias("members")
        )
        .filter(
            "modifiers > 0 AND (modifiers = members OR head IS NULL OR sku IS NULL)"
        )
        .select("order_id")
    )


def _find_orphan_modifiers(lines: DataFrame, salt_counts: SaltCounts) -> DataFrame:
    products = lines.filter(line_rules.is_product()).select(
        "order_id", col("order_detail_id").alias(_PARENT_ID_COLUMN), "sku"
    )
    modifiers = lines.filter(~line_rules.is_product())
    orphans = anti_join(modifiers, products.dropna().distinct(), hot=salt_counts)
    parents = products.select(
        "order_id", _PARENT_ID_COLUMN, lit("sku_mismatch").alias("reason")
    ).distinct()
    return attach(
        orphans, parents, "order_id", _PARENT_ID_COLUMN, hot=salt_counts
    ).fillna({"reason": "no_parent"})
