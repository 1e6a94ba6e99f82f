"""Identity resolution, pattern mining, approximate aggregates and ML queries on the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import cancellation, demand, pickup_time, recommendations, segments
from tillbook.operators import ancestry, baskets, estimates, identity
from tillbook.plans.inputs import DEFAULT_START
from tillbook.sources.raw import RawTables
from tillbook.sources.warehouse import Warehouse


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a person by transitively matching phone numbers and emails."""
    return identity.resolve_identities(RawTables(spark, data_dir).orders)


def line_root_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each line's root product and depth, flagging missing ancestors and cycles."""
    return ancestry.resolve_roots(RawTables(spark, data_dir).lines)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as candidates for new bundles.

    An itemset must appear in at least 5 baskets and have at least 0.1% support.
    """
    return baskets.find_frequent_itemsets(RawTables(spark, data_dir).lines)


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per outlet and month, with totals across both dimensions.

    Publishes one sketch per outlet and day, then merges the sketches at each aggregation level.
    """
    daily_sketches = estimates.build_daily_customer_sketches(
        RawTables(spark, data_dir).orders
    )
    published = Warehouse(spark, output_dir).publish(
        "daily_customer_sketches", daily_sketches
    )
    return estimates.estimate_distinct_customers(published)


def approx_service_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of wait times per outlet and delivery method."""
    return estimates.estimate_service_percentiles(RawTables(spark, data_dir).orders)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or house accounts: those on about 1% or more of orders that have an account."""
    return estimates.find_heavy_hitter_accounts(RawTables(spark, data_dir).orders)


def pickup_time_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_START
) -> DataFrame:
    """Predict the pickup time of each order on or after ``cutoff``, training on earlier orders."""
    return pickup_time.estimate_pickup_times(RawTables(spark, data_dir).orders, cutoff)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_START
) -> DataFrame:
    """Predict the probability of cancellation or refund for each order on or after ``cutoff``."""
    return cancellation.score_cancellation_risk(
        RawTables(spark, data_dir).orders, cutoff
    )


def outlet_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_START
) -> DataFrame:
    """Return forecast and actual daily order counts per outlet, from ``cutoff`` to month end."""
    return demand.forecast_demand(RawTables(spark, data_dir).orders, cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five tiers by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(RawTables(spark, data_dir).orders)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_START
) -> DataFrame:
    """Recommend five products per customer, training on purchases before ``cutoff``."""
    raw = RawTables(spark, data_dir)
    purchases = recommendations.get_purchases_before(raw.lines, raw.orders, cutoff)
    return recommendations.recommend_products(purchases)
