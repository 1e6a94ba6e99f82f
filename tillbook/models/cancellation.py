"""Predict the probability that an order is cancelled or refunded, using logistic regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get, lit

from tillbook.functions import order_rules, periods
from tillbook.models.features import build_order_features, vectorize

FEATURES = ("channel", "source", "part_of_day", "size", "value", "gross_value")

# Strength of the zero-mean prior on the coefficients (L2 regularization). It is fixed, so its
# influence decreases as the training set grows.
PRIOR_STRENGTH = 5.0


def score_cancellation_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and score the rest. Risk is null without training data."""
    is_cancelled = order_rules.is_cancelled_or_refunded().alias("cancelled")
    features_df = build_order_features(
        orders, col("order_date").isNotNull(), is_cancelled
    )
    examples_df = vectorize(features_df, FEATURES).withColumn(
        "label", col("cancelled").cast("double")
    )
    is_before_cutoff = col("order_date") < periods.day_start(cutoff)
    train_df = examples_df.filter(is_before_cutoff)
    test_df = examples_df.filter(~is_before_cutoff)

    n_train, base_rate = train_df.agg(count("*"), avg("label")).first()
    if base_rate in (None, 0, 1):
        return test_df.select(
            "order_id", "cancelled", lit(base_rate).cast("double").alias("risk")
        )
    estimator = LogisticRegression(
        regParam=PRIOR_STRENGTH / n_train, standardization=False, maxIter=30, tol=1e-4
    )
    risk = get(vector_to_array("probability"), 1)
    return (
        estimator.fit(train_df)
        .transform(test_df)
        .select("order_id", "cancelled", risk.alias("risk"))
    )
