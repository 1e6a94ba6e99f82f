"""The order fact: one row per raw order row, in the published 80-column schema."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, size, when

from tillbook.functions import json_lists, order_rules
from tillbook.functions.reductions import SLOTS
from tillbook.operators.orders import (
    customer_name,
    is_food,
    money_columns,
    shared_fact_columns,
    with_payments,
)
from tillbook.sources.fact_schemas import ORDER_FACT
from tillbook.sources.schemas import conform_to_schema
from tillbook.support.joins import bloom_filter, bloom_filter_complement
from tillbook.support.scratch import materialize
from tillbook.support.session import get_till_system
from tillbook.support.skew import find_hot_keys, key_hash, sum_over_key

_COUNT_COLUMNS = ("items_qty", "food_qty")


def order_fact(orders: DataFrame, scan_twice: bool = False) -> DataFrame:
    """Build the order fact, summing item counts across all rows with the same order id.

    The large JSON columns are parsed once and dropped before the single shuffle. ``scan_twice``
    limits that shuffle to rows with duplicate ids plus a few false positives, which is useful when
    the fact is shuffled again downstream.
    """
    hot_keys = find_hot_keys(orders, "order_id")
    if not scan_twice:
        return sum_over_key(
            build_row_level_fact(orders), "refId", hot_keys, *_COUNT_COLUMNS
        )
    hashed = orders.withColumn("id_hash", key_hash("order_id"))
    duplicate_hashes = (
        hashed.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    )
    duplicate_hashes = materialize(duplicate_hashes, "repeated-orders")
    summed = sum_over_key(
        build_row_level_fact(bloom_filter(hashed, duplicate_hashes)),
        "refId",
        hot_keys,
        *_COUNT_COLUMNS,
    )
    return build_row_level_fact(
        bloom_filter_complement(hashed, duplicate_hashes)
    ).unionByName(summed)


def build_row_level_fact(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the order fact with per-row item counts, appending ``extra_columns`` from the input.

    This needs no shuffle and is sufficient for reports that don't read the counts. When order ids
    are unique, it is equivalent to the order fact.
    """
    parsed = with_payments(orders).withColumns(
        {
            "coupons": json_lists.entries(
                "discounts", "discount_name", "discount_amount"
            ),
            "listed": json_lists.entries(
                "order_details", "order_detail_id", "product_type"
            ),
        }
    )
    platform = lit(get_till_system(orders.sparkSession)).alias("userPlatform")
    extra_schema = {
        name: data_type for name, data_type in orders.dtypes if name in extra_columns
    }
    return conform_to_schema(
        parsed.select(*_fact_columns(), platform, *extra_columns),
        {**ORDER_FACT, **extra_schema},
    )


@cache
def _fact_columns() -> tuple[Column, ...]:
    """Return the order fact columns. The promotion slots contain only the order's discounts."""
    coupons = {slot: get("coupons", slot - 1) for slot in SLOTS}
    food_lines = F.filter("listed", lambda line: is_food(line["product_type"]))
    counts = {"items_qty": size("listed"), "food_qty": size(food_lines)}
    return (
        *shared_fact_columns(),
        *money_columns(),
        customer_name(),
        order_rules.payment_status().alias("paymentStatus"),
        order_rules.order_type().alias("orderType"),
        get("listed", 0)["order_detail_id"].alias("orderNumber"),
        *(
            when(size("listed") > 0, count).alias(name)
            for name, count in counts.items()
        ),
        *(coupons[slot]["discount_name"].alias(f"promoName{slot}") for slot in SLOTS),
        *(
            coupons[slot]["discount_amount"].alias(f"promoValue{slot}")
            for slot in SLOTS
        ),
        col("discounts").alias("coupon_applied"),
        col("outlet_code").alias("storeNameInternal"),
        col("total_tax_amount").alias("actual_tax"),
        col("total_amount").alias("totalPay"),
        col("total_shipping_amount").alias("deliveryFee"),
        col("currency"),
    )
