"""Business rules for classifying raw orders and calculating their amounts.

The order fact and the item fact apply different rules to status, order type and GoFood
discounts. Reports depend on both sets of rules, so both are defined here.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    lower,
    try_element_at,
    upper,
    when,
)

from tillbook.functions.money import coalesce_zero

# Delivery platform keywords, in order of precedence, mapped to their payment methods.
PLATFORM_PAYMENT_METHODS = {
    "grabfood": "GrabFood - Delivery",
    "shopeefood": "ShopeeFood - Delivery",
    "gofood": "GoFood - Delivery",
}

# Payment methods under which written-off orders are reported.
WASTAGE = "Wastage"
STAFF_MEAL = "Barista Drink & Snack (100%)"

# Payment statuses used in the fact tables.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"

# The order fact grosses up GoFood reductions to include 11% tax.
GOFOOD_UPLIFT = 1.11


@cache
def platform() -> Column:
    """Return the platform keyword, or null if none matches or either channel field is null."""
    return _extract_platform(concat("channel_detail", "order_type"))


@cache
def platform_payment_method() -> Column:
    """Return the payment method for the order's ``platform``, or null."""
    map_args = [lit(text) for pair in PLATFORM_PAYMENT_METHODS.items() for text in pair]
    return try_element_at(create_map(*map_args), platform())


@cache
def write_off() -> Column:
    """Detect ``WASTAGE`` or ``STAFF_MEAL`` in the raw ``discounts`` text, even in invalid JSON."""
    text = lower("discounts")
    return when(text.contains("wastage"), WASTAGE).when(
        text.like("%barista%meal%"), STAFF_MEAL
    )


def delivery_method() -> Column:
    """Return 'Delivery' if the order type contains that word, otherwise 'Pick Up'."""
    return when(lower("order_type").contains("delivery"), "Delivery").otherwise(
        "Pick Up"
    )


def order_type() -> Column:
    """Return the order fact's order type. 'Delivery' requires both channel fields to be set."""
    return _delivery_or_offline(platform())


@cache
def order_type_item_form() -> Column:
    """Return the item fact's order type. Either channel field alone can identify a platform."""
    return _delivery_or_offline(
        coalesce(
            _extract_platform(col("channel_detail")),
            _extract_platform(col("order_type")),
        )
    )


def is_cancelled() -> Column:
    """Apply the order fact's cancellation rule: an exact status match. Never null."""
    return col("status").eqNullSafe("cancelled")


def is_cancelled_or_refunded() -> Column:
    """Apply the item fact's cancellation rule: case-insensitive, includes refunds. Never null."""
    is_refunded = upper("payment_status").eqNullSafe("REFUNDED")
    return lower("status").eqNullSafe("cancelled") | is_refunded


def payment_status() -> Column:
    return when(is_cancelled(), CANCELLED).otherwise(COMPLETED)


def item_payment_status() -> Column:
    return when(is_cancelled_or_refunded(), CANCELLED).otherwise(COMPLETED)


def is_completed() -> Column:
    """Return whether a row in either fact table counts as a sale."""
    return col("paymentStatus") == COMPLETED


def is_dated_sale() -> Column:
    """Return whether a raw order is dated and not cancelled, as time-series reports require."""
    return col("order_date").isNotNull() & ~is_cancelled()


def is_handed_over() -> Column:
    """Return whether a raw order is a sale with a measurable wait time."""
    return is_dated_sale() & (col("closed_date") >= col("order_date"))


def is_gofood() -> Column:
    """Return whether GoFood discount rules apply. Unlike ``platform``, requires an exact match."""
    return col("channel_detail").eqNullSafe("gofood")


def gross_amount() -> Column:
    """Return the total before reductions, with tax and bag charge; null if any term is null."""
    return (
        col("total_order_amount")
        + col("total_tax_amount")
        + col("total_additional_final_amount")
    )


def stated_reductions() -> Column:
    """Add the order-level discount and promotion totals, returning null if either is null."""
    return col("total_discount_amount") + col("total_promotion_amount")


def reductions_or_zero() -> Column:
    """Add the order-level discount and promotion totals, treating null as 0."""
    return coalesce_zero("total_discount_amount") + coalesce_zero(
        "total_promotion_amount"
    )


def uplifted_reductions() -> Column:
    """Return the tax-inclusive GoFood discount used by the order fact."""
    return stated_reductions() * GOFOOD_UPLIFT


def discount(gofood_discount: Column) -> Column:
    """Return the reported discount, using ``gofood_discount`` for GoFood orders."""
    return when(is_gofood(), gofood_discount).otherwise(stated_reductions())


def net_total(gofood_discount: Column) -> Column:
    """Return the total after reductions, with tax and bag charge.

    The result is null only if ``total_order_amount`` is null.
    """
    reduction = when(is_gofood(), coalesce_zero(gofood_discount)).otherwise(
        reductions_or_zero()
    )
    return (
        col("total_order_amount")
        - reduction
        + coalesce_zero("total_additional_final_amount")
        + coalesce_zero("total_tax_amount")
    )


def _extract_platform(text: Column) -> Column:
    text_lower = lower(text)
    return coalesce(
        *(
            when(text_lower.contains(keyword), keyword)
            for keyword in PLATFORM_PAYMENT_METHODS
        )
    )


def _delivery_or_offline(platform_keyword: Column) -> Column:
    return when(platform_keyword.isNotNull(), "Delivery").otherwise("Offline")
