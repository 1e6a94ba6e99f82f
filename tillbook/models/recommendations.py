"""Recommend products bought by similar customers.

Customers are clustered by purchase history, and products are ranked by popularity within each
cluster. No customer is scored against the full catalog: for one who has bought n products, the top
5 recommendations are within their cluster's top n + 5, so the cost scales only with purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from tillbook.functions import line_rules, order_rules, periods
from tillbook.support.joins import attach
from tillbook.support.scratch import materialize

NUM_TASTE_CLUSTERS = 12
NUM_HASH_FEATURES = 1 << 12

# Pseudo-count of average customers used to smooth cluster rankings towards chain-wide popularity.
PRIOR_CUSTOMERS = 20


def get_purchases_before(
    lines_df: DataFrame, orders_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct (``customer_id``, ``sic``) pairs for purchases before ``cutoff``."""
    customer_orders_df = orders_df.filter(
        order_rules.is_dated_sale()
        & col("customer_id").isNotNull()
        & (col("order_date") < periods.day_start(cutoff))
    ).select("order_id", "customer_id")
    order_products_df = lines_df.filter(
        line_rules.is_product() & col("sku").isNotNull()
    ).select("order_id", line_rules.product_code().alias("sic"))
    purchases_df = attach(
        order_products_df.distinct(), customer_orders_df, "order_id", how="inner"
    )
    return purchases_df.select("customer_id", "sic").distinct()


def recommend_products(
    purchases_df: DataFrame, top_k: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's ``top_k`` product codes, excluding those they have already bought."""
    # Codes are deduplicated, so even a shared account's history is bounded by the catalog size.
    histories_df = materialize(
        purchases_df.groupBy("customer_id").agg(collect_set("sic").alias("bought")),
        "histories",
    )
    customer_count = histories_df.count()
    customers_df = materialize(
        _assign_taste_clusters(histories_df, customer_count, seed), "tastes"
    )
    rankings_df = _rank_products_by_cluster(customers_df, customer_count)
    candidates = F.slice("menu", 1, size("bought") + top_k)
    recommendations = F.slice(array_except(candidates, "bought"), 1, top_k)
    return (
        attach(customers_df, rankings_df, "taste", how="inner")
        .select("customer_id", posexplode(recommendations).alias("index", "sic"))
        .select("customer_id", (col("index") + 1).alias("suggestion_rank"), "sic")
    )


def _assign_taste_clusters(
    histories_df: DataFrame, customer_count: int, seed: int
) -> DataFrame:
    if customer_count < 2:
        return histories_df.withColumn("taste", lit(0))
    hasher = HashingTF(
        inputCol="bought", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    features_df = hasher.transform(histories_df)
    model = KMeans(
        k=NUM_TASTE_CLUSTERS, distanceMeasure="cosine", maxIter=15, seed=seed
    ).fit(features_df)
    return model.transform(features_df).select(
        *histories_df.columns, col("prediction").alias("taste")
    )


def _rank_products_by_cluster(
    customers_df: DataFrame, customer_count: int
) -> DataFrame:
    """Return one row per cluster, with all purchased product codes ranked best first in ``menu``."""
    buyers_by_cluster = array(
        *(count_if(col("taste") == cluster) for cluster in range(NUM_TASTE_CLUSTERS))
    )
    buyer_counts_df = (
        customers_df.select("taste", explode("bought").alias("sic"))
        .groupBy("sic")
        .agg(count("*").alias("all_buyers"), buyers_by_cluster.alias("by_taste"))
    )
    prior = try_divide(col("all_buyers") * PRIOR_CUSTOMERS, lit(customer_count))
    sort_key = struct((-(col("buyers") + prior)).alias("rank"), "sic")
    rankings_df = (
        buyer_counts_df.select("*", posexplode("by_taste").alias("taste", "buyers"))
        .groupBy("taste")
        .agg(sort_array(collect_list(sort_key))["sic"].alias("menu"))
    )
    return materialize(rankings_df, "menus")
