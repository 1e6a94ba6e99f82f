"""Look up products in the manually maintained product master.

The master has a few hundred rows. The joins have no broadcast hint: Spark broadcasts it based on
file size, and falls back to a splittable shuffle join if it ever exceeds the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillbook.functions import line_rules
from tillbook.functions.money import coalesce_zero
from tillbook.support.joins import attach

COUNTRY = "ID"


def get_listed_products(product_master: DataFrame) -> DataFrame:
    """Return ``sic`` and ``sic_category_1`` for ``COUNTRY``. A code may be listed more than once."""
    is_listed = (col("country") == COUNTRY) & col("sic").isNotNull()
    return product_master.filter(is_listed).select("sic", "sic_category_1")


def count_listings(product_master: DataFrame) -> DataFrame:
    """Count the listings per product code, as ``master_rows``."""
    return (
        get_listed_products(product_master)
        .groupBy("sic")
        .agg(count("*").alias("master_rows"))
    )


def replicate_per_listing(df: DataFrame, product_master: DataFrame) -> DataFrame:
    """Return each row once per listing of its ``sic``, or once if the code is unlisted.

    The published item fact has always had this fan-out; ``master_coverage`` shows its impact.
    """
    return attach(df, get_listed_products(product_master).select("sic"), "sic")


def line_categories(lines: DataFrame, product_master: DataFrame) -> DataFrame:
    """Left join product lines to every listing of their code. ``in_master`` flags the matches."""
    products = lines.filter(line_rules.is_product()).select(
        "order_id", "order_detail_id", "sku", line_rules.product_code().alias("sic")
    )
    listings = get_listed_products(product_master).withColumn("in_master", lit(True))
    return attach(products, listings, "sic").withColumn(
        "in_master", col("in_master").isNotNull()
    )


def master_coverage(items: DataFrame, product_master: DataFrame) -> DataFrame:
    """Classify the master listing of each sold product code as 'missing', 'ok' or 'repeated'.

    ``inflated_amount`` is how much duplicate listings add to the item fact's gross amount.
    """
    product_sales = items.groupBy(line_rules.product_code().alias("sic")).agg(
        count("*").alias("item_rows"), F.sum("total_order_amount").alias("gross_amount")
    )
    listing_count = coalesce_zero("master_rows")
    coverage = (
        when(listing_count == 0, "missing")
        .when(listing_count == 1, "ok")
        .otherwise("repeated")
    )
    inflated_amount = when(
        listing_count > 1, col("gross_amount") * (listing_count - 1)
    ).otherwise(0.0)
    return product_sales.join(count_listings(product_master), "sic", "left").select(
        "sic",
        coverage.alias("coverage"),
        listing_count.alias("master_rows"),
        "item_rows",
        "gross_amount",
        inflated_amount.alias("inflated_amount"),
    )
