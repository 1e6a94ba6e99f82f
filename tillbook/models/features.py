"""Features available at the time an order is placed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    when,
)

from tillbook.functions import json_lists, order_rules
from tillbook.support.joins import anti_join
from tillbook.support.scratch import materialize

# Feature hashing keeps model size independent of the number of outlets and handles unseen values.
NUM_HASH_FEATURES = 1 << 14

# About half the price of a drink. Smaller amounts are nearly equivalent after the log transform.
AMOUNT_SCALE = 10_000


def build_order_features(
    orders_df: DataFrame, is_eligible: Column, target: Column
) -> DataFrame:
    """Materialize each eligible order's id, date, ``target`` and non-null features.

    Orders with duplicate rows are excluded, since there is no way to tell which row is correct.
    """
    channel = coalesce("channel", lit("unknown"))
    order_value = coalesce("total_amount", "subtotal", "total_order_amount")
    log_item_count = log1p("items")
    features = {
        "outlet": coalesce("outlet_id", lit("unknown")),
        "channel": channel,
        "source": concat_ws(
            "/", channel, coalesce(order_rules.platform(), "channel_detail")
        ),
        "hour": hour("order_date").cast("string"),
        "part_of_day": floor(hour("order_date") / 4).cast("string"),
        "size": log_item_count,
        "size_squared": log_item_count * log_item_count,
        "delivery_size": when(channel == "food_delivery", log_item_count).otherwise(
            0.0
        ),
        "value": _log_amount(order_value),
        "gross_value": _log_amount(coalesce("total_order_amount", order_value)),
    }
    eligible_df = orders_df.filter(is_eligible).withColumn(
        "items", json_lists.entry_count("order_details")
    )
    features_df = eligible_df.withColumns(features).select(
        "order_id", "order_date", target, *features
    )
    duplicate_ids_df = (
        orders_df.groupBy("order_id")
        .count()
        .filter(col("count") > 1)
        .select("order_id")
    )
    return materialize(anti_join(features_df, duplicate_ids_df), "order-features")


def vectorize(features_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Hash the given columns from ``build_order_features`` into a ``features`` vector column."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    return hasher.transform(features_df)


def _log_amount(amount: Column) -> Column:
    return log1p(greatest(amount, lit(0)) / AMOUNT_SCALE)
