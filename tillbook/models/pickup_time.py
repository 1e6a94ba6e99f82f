"""Estimate when an order will be ready.

Slow outlets and peak hours have a multiplicative effect on wait time, so the model is log-linear.
Inverting the log transform estimates the median, which suits absolute error measured in seconds.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    make_dt_interval,
)

from tillbook.functions import order_rules, periods
from tillbook.models.features import build_order_features, vectorize

FEATURES = ("outlet", "channel", "hour", "size", "size_squared", "delivery_size")

# Cap in seconds (about 300 years) so that extreme predictions can't overflow the pickup timestamp.
_OVERFLOW_GUARD = 1e10


def estimate_pickup_times(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the rest (null without training data)."""
    actual_seconds = periods.wait_seconds().alias("actual_seconds")
    features_df = build_order_features(
        orders, order_rules.is_handed_over(), actual_seconds
    )
    examples_df = vectorize(features_df, FEATURES).withColumn(
        "label", log1p("actual_seconds")
    )
    is_before_cutoff = col("order_date") < periods.day_start(cutoff)
    train_df = examples_df.filter(is_before_cutoff)
    test_df = examples_df.filter(~is_before_cutoff)

    if train_df.isEmpty():
        predictions_df = test_df.withColumn(
            "predicted_seconds", lit(None).cast("double")
        )
    else:
        model = LinearRegression(
            solver="l-bfgs", maxIter=30, tol=1e-4, regParam=1e-3
        ).fit(train_df)
        clipped = greatest(
            least("prediction", lit(math.log(_OVERFLOW_GUARD))), lit(0.0)
        )
        predictions_df = model.transform(test_df).withColumn(
            "predicted_seconds", expm1(clipped)
        )

    wait_interval = make_dt_interval(secs=col("predicted_seconds"))
    return predictions_df.select(
        "order_id",
        "order_date",
        "actual_seconds",
        "predicted_seconds",
        (col("order_date") + wait_interval).alias("estimated_pickup_time"),
    )
