"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    unix_date,
)

from tillbook.functions import order_rules, periods
from tillbook.functions.money import sum_or_zero
from tillbook.support.scratch import materialize

RFM_METRICS = ("recency_days", "order_count", "spend")


def segment_customers(
    orders_df: DataFrame, n_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, numbered by ascending spend."""
    rfm_df = _compute_rfm_metrics(orders_df)
    log_metrics = [log1p(name) for name in RFM_METRICS]
    means, stddevs = rfm_df.agg(
        array(*map(avg, log_metrics)), array(*map(stddev_pop, log_metrics))
    ).first()
    if not any(stddevs):
        return rfm_df.withColumn("segment", lit(0))

    z_scores = (
        (log_metric - mean) / stddev if stddev else lit(0.0)
        for log_metric, mean, stddev in zip(log_metrics, means, stddevs, strict=True)
    )
    features_df = rfm_df.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(k=n_segments, seed=seed, maxIter=20, tol=1e-2).fit(features_df)
    centroid_spend = [
        centroid[RFM_METRICS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = lit(
        sorted(range(len(centroid_spend)), key=centroid_spend.__getitem__)
    )
    segment = (array_position(clusters_by_spend, col("prediction")) - 1).cast("int")
    return model.transform(features_df).select(
        *rfm_df.columns, segment.alias("segment")
    )


def _compute_rfm_metrics(orders_df: DataFrame) -> DataFrame:
    totals_df = materialize(
        orders_df.filter(order_rules.is_dated_sale() & col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(unix_date(periods.order_day())).alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            greatest(sum_or_zero("total_amount"), lit(0.0)).alias("spend"),
        ),
        "customer-totals",
    )
    latest_order_day = lit(totals_df.agg(F.max("last_day")).first()[0]).cast("int")
    rfm_df = totals_df.withColumn("recency_days", latest_order_day - col("last_day"))
    return rfm_df.select("customer_id", *RFM_METRICS)
