"""Detect data quality issues in raw orders and lines that distort the fact tables.

Each check returns findings: one row per id and violated ``rule``, where ``row_count`` is the
number of rows with that id that violate the rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    least,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from tillbook.functions import json_lists, line_rules
from tillbook.functions.money import CURRENCY
from tillbook.operators.lines import find_missing_orders
from tillbook.sources import schemas
from tillbook.support.joins import (
    attach,
    distinct_semi_join,
    bloom_anti_join,
    semi_join,
    bloom_filter,
    union_by_name,
)
from tillbook.support.scratch import materialize
from tillbook.support.skew import find_hot_keys

REPEATED_ID = "repeated_id"

_PARENT_ID_COLUMN = "parent_order_detail_id"

# Amount columns used to derive an order's subtotal, discount and total.
_ORDER_AMOUNTS = (
    "total_order_amount",
    "total_tax_amount",
    "total_additional_final_amount",
    "total_discount_amount",
    "total_promotion_amount",
)


def order_findings(orders: DataFrame) -> DataFrame:
    """Check orders for row-level violations and duplicate ids ('conflicting_rows' if rows differ)."""
    rules = {
        "no_order_date": col("order_date").isNull(),
        "closed_before_order": col("closed_date") < col("order_date"),
        "null_amount": _any(col(name).isNull() for name in _ORDER_AMOUNTS),
        "negative_amount": least(*_ORDER_AMOUNTS) < 0,
        "bad_json": _any(map(json_lists.is_damaged, schemas.ORDER_JSON_ARRAY_COLUMNS)),
        "other_currency": ~col("currency").eqNullSafe(CURRENCY),
    }
    findings = materialize(_validate_rows(orders, "order_id", rules), "order-findings")
    # Only the few orders with duplicate ids need a full-row comparison.
    duplicate_ids = findings.filter(col("rule") == REPEATED_ID).drop("rule")
    conflicts = (
        attach(
            orders,
            duplicate_ids,
            "order_id",
            how="inner",
            hot=find_hot_keys(orders, "order_id"),
        )
        .distinct()
        .groupBy("order_id", "row_count")
        .count()
        .filter(col("count") > 1)
        .select("order_id", lit("conflicting_rows").alias("rule"), "row_count")
    )
    return union_by_name(findings, conflicts)


def line_findings(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Check lines for row-level violations, duplicate ids and broken order or parent references."""
    rules = {
        "no_sku": col("sku").isNull()
        | (length("sku") < line_rules.PRODUCT_CODE_LENGTH),
        "bad_quantity": col("quantity").isNull() | (col("quantity") <= 0),
        "bad_json": _any(map(json_lists.is_damaged, schemas.LINE_JSON_ARRAY_COLUMNS)),
    }
    broken_references = (
        _find_broken_references(lines, orders)
        .groupBy("order_detail_id", "rule")
        .agg(F.sum("count").alias("row_count"))
    )
    return union_by_name(
        _validate_rows(lines, "order_detail_id", rules), broken_references
    )


def split_valid_invalid(
    df: DataFrame, findings: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by id into valid and invalid rows, adding the violated ``rules`` to the latter."""
    violations = findings.groupBy(key).agg(
        sort_array(collect_set("rule")).alias("rules")
    )
    hot_keys = find_hot_keys(df, key)
    invalid_ids = findings.select(key)
    valid_rows = bloom_anti_join(df, invalid_ids, hot=hot_keys)
    return valid_rows, attach(
        bloom_filter(df, invalid_ids), violations, key, how="inner", hot=hot_keys
    )


def _validate_rows(df: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate row-level rules and detect duplicate keys in a single pass."""
    violation_flags = df.select(
        key, *(condition.alias(rule) for rule, condition in rules.items())
    )
    counts = violation_flags.groupBy(key).agg(
        when(count("*") > 1, count("*")).alias(REPEATED_ID),
        *(count_if(rule).alias(rule) for rule in rules),
    )
    return counts.unpivot(key, [REPEATED_ID, *rules], "rule", "row_count").filter(
        "row_count > 0"
    )


def _find_broken_references(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each distinct reference and violated rule, pre-aggregating duplicates into ``count``.

    Missing orders and parents are identified from ids alone, then joined to the referencing lines.
    """

    def count_references(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "order_detail_id", "order_id", _PARENT_ID_COLUMN, "product_modifier_id"
        ).count()

    def find_references_to(missing_keys: DataFrame) -> DataFrame:
        return semi_join(
            count_references(bloom_filter(lines, missing_keys)),
            missing_keys,
            nulls_match=True,
        )

    orphans = find_references_to(
        materialize(find_missing_orders(lines, orders), "missing-orders")
    )
    missing_parents = materialize(_find_missing_parents(lines), "missing-parents")
    line_ids = lines.select(col("order_detail_id").alias(_PARENT_ID_COLUMN))
    cross_order_parents = distinct_semi_join(
        line_ids, missing_parents.select(_PARENT_ID_COLUMN).distinct()
    )
    cross_order_parents = cross_order_parents.withColumn(
        "rule", lit("parent_in_other_order")
    )
    unmatched_lines = union_by_name(
        attach(
            find_references_to(missing_parents), cross_order_parents, _PARENT_ID_COLUMN
        ),
        count_references(
            lines.filter(~line_rules.has_parent() & ~line_rules.is_product())
        ),
    )
    rule = coalesce("rule", when(~line_rules.is_product(), "no_parent"))
    return union_by_name(
        orphans.withColumn("rule", lit("no_order")),
        unmatched_lines.withColumn("rule", rule).dropna(subset="rule"),
    )


def _find_missing_parents(lines: DataFrame) -> DataFrame:
    """Return the referenced (order id, parent id) pairs with no matching line in that order."""
    id_entries = array(
        struct(
            col("order_detail_id").alias(_PARENT_ID_COLUMN), lit(True).alias("found")
        ),
        struct(_PARENT_ID_COLUMN, lit(False).alias("found")),
    )
    return (
        lines.select("order_id", inline(id_entries))
        .filter(line_rules.has_parent())
        .groupBy("order_id", _PARENT_ID_COLUMN)
        .agg(F.max("found").alias("found"))
        .filter("NOT found OR order_id IS NULL")
        .drop("found")
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
