"""Learn interpretable rules that identify orders that fail reconciliation.

Each order is described by boolean traits, such as "has a bundle" or "channel is store". A shallow
decision tree splits on these traits, and each root-to-leaf path becomes a rule. One tree is fitted
on all orders. A second is fitted only on those with no known cause, to surface new patterns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    row_number,
    try_divide,
    when,
)

from tillbook.functions import line_rules, order_rules, reductions
from tillbook.functions.money import is_material, coalesce_zero
from tillbook.support.joins import union_by_name
from tillbook.support.parallel import run_in_parallel
from tillbook.support.scratch import materialize

ALL_ORDERS = "all orders"
NO_KNOWN_CAUSE = "no known cause"

_BRANCH_PATTERN = re.compile(r"( *)(If|Else) \(feature (\d+) ")


def extract_order_traits(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return one row per ``RefId`` with an array of the ``traits`` that apply to the order."""
    category_cols = ("channel", "channel_detail", "outlet_id", "payment_status")
    order_conditions = {
        "is taxed": col("total_tax_amount") != 0,
        "has a bag charge": col("total_additional_final_amount") != 0,
        "has discounts": col("total_discount_amount") != 0,
        "has promotions": col("total_promotion_amount") != 0,
    }
    line_conditions = {
        "has a bundle": line_rules.is_bundle(),
        "has modifiers": ~line_rules.is_product(),
        "has a nested product": line_rules.is_product() & line_rules.has_parent(),
        "has a line without value": col("total_order_amount").isNull(),
    }
    order_summary_df = orders_df.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in category_cols),
        *(
            F.max(condition).alias(trait)
            for trait, condition in order_conditions.items()
        ),
        F.max("total_order_amount").alias("order_value"),
        F.max(order_rules.reductions_or_zero()).alias("order_reductions"),
    )
    line_summary_df = lines_df.groupBy("order_id").agg(
        *(
            F.max(condition).alias(trait)
            for trait, condition in line_conditions.items()
        ),
        F.sum("total_order_amount").alias("line_value"),
        F.sum(reductions.listed_total()).alias("line_reductions"),
    )

    def build_mismatch_trait(metric: str) -> Column:
        differs = is_material(
            coalesce_zero(f"order_{metric}") - coalesce_zero(f"line_{metric}")
        )
        return when(differs, f"differs from its lines in {metric}")

    traits = array(
        *(
            concat(lit(f"{name} is "), coalesce(name, lit("missing")))
            for name in category_cols
        ),
        *(when(col(trait), trait) for trait in (*order_conditions, *line_conditions)),
        build_mismatch_trait("value"),
        build_mismatch_trait("reductions"),
    )
    return order_summary_df.join(line_summary_df, "order_id", "left").select(
        col("order_id").alias("RefId"), array_compact(traits).alias("traits")
    )


def learn_anomaly_rules(
    diagnosis_df: DataFrame,
    traits_df: DataFrame,
    max_conditions: int = 4,
    min_orders: int = 5,
) -> DataFrame:
    """Fit both trees and return their ranked rules.

    Within a ``population``, each order matches exactly one rule. ``lift`` is the rule's anomaly
    rate divided by the population's, and ``anomaly_share`` is the fraction of the population's
    anomalies that the rule covers.
    """
    # Aggregate orders with identical traits and outcomes into one weighted training row.
    profiles_df = materialize(
        diagnosis_df.join(traits_df, "RefId")
        .groupBy(
            "traits", "unexplained", col("anomalous").cast("double").alias("label")
        )
        .agg(count("*").alias("orders")),
        "order-profiles",
    )
    rule_dfs = run_in_parallel(
        profiles_df.sparkSession,
        lambda: _fit_tree_rules(profiles_df, ALL_ORDERS, max_conditions, min_orders),
        lambda: _fit_tree_rules(
            profiles_df.filter("unexplained"),
            NO_KNOWN_CAUSE,
            max_conditions,
            min_orders,
        ),
    )
    population_window = Window.partitionBy("population")
    anomaly_rate = col("anomaly_count") / col("order_count")
    n_anomalies, n_orders = (
        F.sum(name).over(population_window) for name in ("anomaly_count", "order_count")
    )
    rank_window = population_window.orderBy(
        anomaly_rate.desc(), desc("order_count"), "rule"
    )
    return union_by_name(*rule_dfs).select(
        "population",
        row_number().over(rank_window).alias("rule_rank"),
        "rule",
        "order_count",
        "anomaly_count",
        anomaly_rate.alias("anomaly_rate"),
        try_divide(anomaly_rate * n_orders, n_anomalies).alias("lift"),
        try_divide("anomaly_count", n_anomalies).alias("anomaly_share"),
    )


def _fit_tree_rules(
    profiles_df: DataFrame, population: str, max_depth: int, min_orders: int
) -> DataFrame:
    n_orders, n_labels = profiles_df.agg(
        F.sum("orders"), count_distinct("label")
    ).first()
    if n_labels < 2 or n_orders <= 2 * min_orders:
        with_rule_df = profiles_df.withColumn("rule", lit(_format_rule([])))
    else:
        n_traits = profiles_df.select(explode("traits")).distinct().count()
        vectorizer = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=n_traits + 1
        )
        vectorizer_model = vectorizer.fit(profiles_df)
        train_df = vectorizer_model.transform(profiles_df)
        # Use a regressor: a classifier merges leaves with the same majority class, hiding rare causes.
        tree = DecisionTreeRegressor(
            maxDepth=max_depth,
            weightCol="orders",
            minWeightFractionPerNode=min_orders / n_orders,
            leafCol="leaf",
            seed=0,
        ).fit(train_df)
        rule = get(
            lit(_parse_leaf_rules(tree, vectorizer_model.vocabulary)),
            col("leaf").cast("int"),
        )
        with_rule_df = tree.transform(train_df).withColumn("rule", rule)
    return with_rule_df.groupBy(lit(population).alias("population"), "rule").agg(
        F.sum("orders").alias("order_count"),
        F.sum(col("orders") * col("label").cast("int")).alias("anomaly_count"),
    )


def _parse_leaf_rules(
    tree: DecisionTreeRegressionModel, vocabulary: Sequence[str]
) -> list[str]:
    """Parse leaf rules, left to right, from ``toDebugString``, the only public view of the tree."""
    rules: list[str] = []
    path: dict[int, str] = {}
    for line in tree.toDebugString.splitlines():
        if branch := _BRANCH_PATTERN.match(line):
            indent, trait = len(branch[1]), vocabulary[int(branch[3])]
            path = {
                level: condition for level, condition in path.items() if level < indent
            }
            path[indent] = trait if branch[2] == "Else" else f"not ({trait})"
        elif line.lstrip().startswith("Predict"):
            rules.append(_format_rule(list(path.values())))
    return rules


def _format_rule(conditions: Sequence[str]) -> str:
    return " and ".join(conditions) or "any order"
