"""Order-level columns used to build the order fact and the item fact."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    upper,
)

from tillbook.functions import json_lists, order_rules, periods
from tillbook.functions.reductions import SLOTS, listed_reductions
from tillbook.support.joins import attach
from tillbook.support.skew import find_hot_keys

# An embedded line is food if its product type contains this substring (case-sensitive).
FOOD_TYPE = "Food"


def is_food(product_type: Column) -> Column:
    return product_type.contains(FOOD_TYPE)


def ref_id() -> Column:
    return col("order_id").alias("refId")


@cache
def party_columns() -> tuple[Column, ...]:
    """Return the columns that identify the order, outlet and customer."""
    return (
        ref_id(),
        col("order_reference").alias("invoiceNumber"),
        col("outlet_id").alias("storeId"),
        col("outlet_name").alias("storeName"),
        col("customer_id").alias("customerRefId"),
        col("customer_phone_number").alias("phoneNumber"),
        col("customer_email").alias("customerEmail"),
    )


def customer_name() -> Column:
    """Concatenate the first and last name. Return null if either is null."""
    return concat("customer_first_name", lit(" "), "customer_last_name").alias(
        "customerName"
    )


@cache
def calendar_columns() -> tuple[Column, ...]:
    """Return the order's timestamp, date, month and ISO week columns."""
    day = periods.order_day()
    return (
        col("order_date").alias("createdAt"),
        col("order_date").alias("localTime"),
        day.alias("localDate"),
        periods.month_label(day).alias("localMonth"),
        periods.week_label(day).alias("localWeek"),
    )


def with_payments(orders: DataFrame) -> DataFrame:
    """Add ``payments``, the parsed transactions that ``payment_columns`` reads."""
    fields = ("transaction_id", "payment_type_name", "amount")
    return orders.withColumn("payments", json_lists.entries("transactions", *fields))


@cache
def payment_columns() -> tuple[Column, ...]:
    """Return the payment slot columns.

    A delivery platform overrides the first slot's method; a write-off overrides ``paymentMethod``.
    """
    payments = {slot: get("payments", slot - 1) for slot in SLOTS}
    methods = {slot: payment["payment_type_name"] for slot, payment in payments.items()}
    methods[1] = coalesce(order_rules.platform_payment_method(), methods[1])
    return (
        *(methods[slot].alias(f"paymentMethod{slot}") for slot in SLOTS),
        *(
            payments[slot]["amount"].alias(f"paymentMethod{slot}_amount")
            for slot in SLOTS
        ),
        coalesce(order_rules.write_off(), methods[1]).alias("paymentMethod"),
        payments[1]["transaction_id"].alias("trx_numbers"),
    )


@cache
def shared_fact_columns() -> tuple[Column, ...]:
    """Return the order columns that are identical in both facts. Requires ``with_payments``."""
    return (
        *party_columns(),
        *calendar_columns(),
        *payment_columns(),
        order_rules.delivery_method().alias("deliveryMethod"),
        upper("status").alias("orderStatus"),
        col("outlet_id").alias("sh_storeId"),
        col("order_date").alias("created_1"),
        col("closed_date").alias("processed_3"),
        col("closed_date").alias("completed_4"),
    )


@cache
def money_columns() -> tuple[Column, ...]:
    """Return the order amount columns for the order fact."""
    return _amount_columns(order_rules.uplifted_reductions(), nett_sales="total_amount")


@cache
def money_columns_item_form() -> tuple[Column, ...]:
    """Return the order amount columns for the item fact. Requires ``promoAmountTotal``."""
    return _amount_columns(col("promoAmountTotal"), nett_sales="subtotal")


def build_order_header(orders: DataFrame) -> DataFrame:
    """Select the id, outlet, customer and calendar columns for each order row."""
    return orders.select(*party_columns(), customer_name(), *calendar_columns())


def order_payments(orders: DataFrame) -> DataFrame:
    """Extract the ``payment_columns`` for each order row."""
    return with_payments(orders).select(ref_id(), *payment_columns())


def classify_orders(orders: DataFrame) -> DataFrame:
    """Classify each order row. Columns ending in ``_item`` follow the item fact's rules."""
    return orders.select(
        ref_id(),
        order_rules.delivery_method().alias("deliveryMethod"),
        upper("status").alias("orderStatus"),
        order_rules.order_type().alias("orderType"),
        order_rules.order_type_item_form().alias("orderType_item"),
        order_rules.payment_status().alias("paymentStatus"),
        order_rules.item_payment_status().alias("paymentStatus_item"),
    )


def order_money(orders: DataFrame) -> DataFrame:
    """Compute each order row's amounts using the order fact's rules."""
    return orders.select(ref_id(), *money_columns())


def compute_order_amounts_item_form(orders: DataFrame) -> DataFrame:
    """Compute each order row's amounts using the item fact's rules."""
    return with_promo_total(orders).select(ref_id(), *money_columns_item_form())


def with_promo_total(orders: DataFrame) -> DataFrame:
    """Add ``promoAmountTotal``: listed reductions summed over the order's rows, or null if none."""
    totals = (
        orders.select("order_id", inline(listed_reductions("amount")))
        .groupBy("order_id")
        .agg(F.sum("amount").alias("promoAmountTotal"))
    )
    return attach(orders, totals, "order_id", hot=find_hot_keys(orders, "order_id"))


def explode_embedded_lines(orders: DataFrame, *fields: str) -> DataFrame:
    """Explode ``order_details`` to one row per embedded line, with ``order_id`` and ``fields``."""
    return orders.select(
        "order_id", inline(json_lists.entries("order_details", *fields))
    )


def order_item_counts(orders: DataFrame) -> DataFrame:
    """Count embedded lines and food lines per order, across all of the order's rows."""
    return (
        explode_embedded_lines(orders, "product_type")
        .groupBy("order_id")
        .agg(
            count("*").alias("items_qty"),
            count_if(is_food(col("product_type"))).alias("food_qty"),
        )
    )


def _amount_columns(gofood_discount: Column, nett_sales: str) -> tuple[Column, ...]:
    return (
        order_rules.gross_amount().alias("subTotal"),
        order_rules.discount(gofood_discount).alias("discount"),
        order_rules.net_total(gofood_discount).alias("total"),
        col("total_tax_amount").alias("tax"),
        col(nett_sales).alias("nettSales"),
    )
