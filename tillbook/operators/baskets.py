"""Mine frequent itemsets: sets of products that are often bought together.

Itemsets are extended one product code at a time, in sorted order, and only from frequent prefixes.
Each basket keeps only the codes that can still extend its prefix, so the cost of a large basket
(e.g. catering) scales with its frequent itemsets rather than all its subsets. Candidates are
counted map-side; only counts are shuffled. MLlib's FP-growth has no limit on itemset size and would
emit 2^n itemsets for a few duplicates of one basket of n codes.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode_outer,
    product,
    size,
    sort_array,
    try_divide,
)

from tillbook.functions import line_rules
from tillbook.support.joins import attach, semi_join, union_by_name
from tillbook.support.scratch import materialize


def find_frequent_itemsets(
    lines: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` product codes that meet both thresholds, with lift."""
    basket_items = materialize(
        lines.filter(line_rules.is_product() & col("sku").isNotNull())
        .select("order_id", line_rules.product_code().alias("code"))
        .distinct(),
        "basket-contents",
    )
    total_baskets = basket_items.select("order_id").distinct().count()
    is_frequent = col("basket_count") >= max(
        min_baskets, math.ceil(total_baskets * min_support)
    )

    frequent_items = (
        basket_items.groupBy("code")
        .agg(count("*").alias("basket_count"))
        .filter(is_frequent)
    )
    empty_prefix = array().cast("array<string>")
    levels = [
        materialize(frequent_items.withColumn("prefix", empty_prefix), "frequent-sets")
    ]
    projected_baskets = _deduplicate_baskets(basket_items, levels[0]).withColumn(
        "prefix", empty_prefix
    )
    while len(levels) < max_size:
        projected_baskets = _extend_prefixes(projected_baskets, levels[-1])
        candidate_counts = (
            projected_baskets.select("prefix", explode("rest").alias("code"), "copies")
            .groupBy("prefix", "code")
            .agg(F.sum("copies").alias("basket_count"))
        )
        levels.append(
            materialize(candidate_counts.filter(is_frequent), "frequent-sets")
        )
    return _with_lift(union_by_name(*levels[1:]), levels[0], total_baskets)


def _deduplicate_baskets(
    basket_items: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Collect each basket's frequent codes in ``rest`` and count equal baskets in ``copies``."""
    baskets = (
        semi_join(basket_items, frequent_items.select("code"))
        .groupBy("order_id")
        .agg(sort_array(collect_set("code")).alias("rest"))
        .filter(size("rest") > 1)
    )
    return materialize(
        baskets.groupBy("rest").agg(count("*").alias("copies")), "baskets"
    )


def _extend_prefixes(
    projected_baskets: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Extend each basket's ``prefix`` with each code in ``rest`` that forms a frequent itemset."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        collect_set("code").alias("extensions")
    )
    pruned = attach(projected_baskets, extensions, "prefix", how="inner").select(
        "prefix", array_intersect("rest", "extensions").alias("rest"), "copies"
    )
    # Use posexplode_outer so the optimizer doesn't recompute the intersection in a filter.
    exploded = pruned.select("*", posexplode_outer("rest").alias("index", "code"))
    return exploded.filter(col("index") < size("rest") - 1).select(
        array_append("prefix", col("code")).alias("prefix"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "copies",
    )


def _with_lift(
    itemsets: DataFrame, frequent_items: DataFrame, total_baskets: int
) -> DataFrame:
    support = try_divide("basket_count", lit(total_baskets))
    exploded_itemsets = itemsets.select(
        array_append("prefix", col("code")).alias("codes"), "basket_count"
    ).withColumn("code", explode("codes"))
    return (
        attach(
            exploded_itemsets,
            frequent_items.select("code", support.alias("code_support")),
            "code",
        )
        .groupBy("codes", "basket_count")
        .agg(product("code_support").alias("by_chance"))
        .select(
            array_join("codes", ",").alias("products"),
            size("codes").alias("set_size"),
            "basket_count",
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )
