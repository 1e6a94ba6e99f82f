"""Parse the ``discounts`` and ``promotions`` JSON arrays on orders, lines and sold items."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    coalesce,
    col,
    concat,
    lit,
    signum,
    struct,
    to_json,
    transform,
    when,
)

from tillbook.functions import json_lists, line_rules

# Indices of the numbered payment, discount and promotion columns in the fact tables.
SLOTS = (1, 2, 3)

# The placeholder name that GoFood sends for all of its own promotions.
GENERIC_PROMOTION = "GoFood Promotion"

# Maps line-level list columns to their item-level names.
ITEM_LIST_COLUMNS = {"promotions": "i_promotions", "discounts": "i_discounts"}

RANKED_TYPE = "array<struct<promo_name: string, promo_amount: double>>"


@cache
def listed_reductions(*parts: str) -> Column:
    """Parse a raw row's discounts, then promotions. ``parts`` selects "name" and/or "amount"."""
    return _parse_reductions(
        ("discounts", "promotions"), ("discount", "promotion"), parts
    )


@cache
def item_reductions(*parts: str) -> Column:
    """Parse a sold item's promotions, then discounts, preferring each entry's promotion fields."""
    return _parse_reductions(
        tuple(ITEM_LIST_COLUMNS.values()), ("promotion", "discount"), parts
    )


def may_have_reductions() -> Column:
    """Return a cheap prefilter for raw rows with reductions; it has no false negatives."""
    return json_lists.may_have_entries("discounts") | json_lists.may_have_entries(
        "promotions"
    )


def discount_amounts() -> Column:
    """Return a raw row's discount amounts, with null for any that can't be parsed."""
    return json_lists.entries("discounts", "discount_amount")["discount_amount"]


def promotion_amounts() -> Column:
    """Return a raw row's promotion amounts, with null for any that can't be parsed."""
    return json_lists.entries("promotions", "promotion_amount")["promotion_amount"]


@cache
def listed_total() -> Column:
    """Sum a raw row's discount and promotion amounts."""
    return json_lists.sum_amounts(discount_amounts()) + json_lists.sum_amounts(
        promotion_amounts()
    )


@cache
def ranked_reductions() -> Column:
    """Return a raw row's positive reductions as ``promo_name``, ``promo_amount``, largest first.

    The sort is stable, so equal amounts keep their original order.
    """
    positive = F.filter(
        listed_reductions("name", "amount"), lambda entry: entry["amount"] > 0
    )
    ranked = array_sort(
        positive, lambda a, b: signum(b["amount"] - a["amount"]).cast("int")
    )
    return ranked.cast(RANKED_TYPE)


@cache
def bundle_promotion_entries() -> Column:
    """Return a bundle's promotions with amounts summed by name and type.

    ``GENERIC_PROMOTION`` is replaced with the bundle's product name before grouping. Groups are
    ordered by first occurrence.
    """

    def normalize_entry(entry: Column) -> Column:
        name = entry["promotion_name"]
        resolved_name = when(name == GENERIC_PROMOTION, col("product_name")).otherwise(
            name
        )
        key = struct(
            resolved_name.alias("promotion_name"),
            entry["promotion_type"].alias("promotion_type"),
        )
        return struct(key.alias("identity"), entry["promotion_amount"].alias("amount"))

    def merge_duplicates(entries: Column) -> Column:
        def with_total(key: Column) -> Column:
            amounts = F.filter(entries, lambda entry: entry["identity"] == key)[
                "amount"
            ]
            null_amount = lit(None).cast("double")
            total = aggregate(
                amounts, null_amount, lambda acc, x: coalesce(acc + x, acc, x)
            )
            return key.withField("promotion_amount", total)

        return transform(array_distinct(entries["identity"]), with_total)

    fields = ("promotion_name", "promotion_type", "promotion_amount")
    return json_lists.with_parsed(
        transform(json_lists.entries("promotions", *fields), normalize_entry),
        merge_duplicates,
    )


@cache
def promotions_on_items() -> Column:
    """Return the promotions that items inherit from their product line, normalized for bundles."""
    bundle_promotions = to_json_list(bundle_promotion_entries())
    return when(line_rules.is_bundle(), bundle_promotions).otherwise(col("promotions"))


def to_json_list(entries: Column) -> Column:
    """Serialize an array of entries to JSON, including null fields."""
    return to_json(entries, {"ignoreNullFields": "false"})


def _parse_reductions(
    columns: Sequence[str], prefixes: Sequence[str], parts: Sequence[str]
) -> Column:
    """Parse and concatenate the JSON arrays in ``columns``.

    Tills write both entry types to either list, so fields are coalesced in ``prefixes`` order.
    """
    defaults = {"name": lit(None), "amount": lit(0.0)}

    def extract_field(entry: Column, part: str) -> Column:
        return coalesce(
            *(entry[f"{prefix}_{part}"] for prefix in prefixes), defaults[part]
        ).alias(part)

    fields = [f"{prefix}_{part}" for prefix in prefixes for part in parts]
    entries = concat(*(json_lists.entries(column, *fields) for column in columns))
    return transform(
        entries, lambda entry: struct(*(extract_field(entry, part) for part in parts))
    )
