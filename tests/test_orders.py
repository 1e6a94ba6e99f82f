"""Tests for order-level transformations, using hand-built orders and expected results."""

from __future__ import annotations

import json
from datetime import datetime

from pytest import approx

from tests.comparing import sorted_tuples
from tests.rows import discounts, order, create_orders_df, promotions
from tillbook.operators import orders
from tillbook.operators.order_fact import order_fact
from tillbook.operators.promotions import build_order_promo_slots
from tillbook.sources.fact_schemas import ORDER_FACT
from tillbook.support.session import TILL_SYSTEM_SETTING


def test_local_week_uses_iso_year(spark):
    df = create_orders_df(
        spark,
        order("a", order_date=datetime(2025, 12, 29)),
        order("b", order_date=datetime(2027, 1, 1, 23, 59)),
        order("c", order_date=None),
    )
    assert sorted_tuples(
        orders.build_order_header(df), "refId", "localMonth", "localWeek"
    ) == [
        ("a", "2025-12", "2026-01"),
        ("b", "2027-01", "2026-53"),
        ("c", None, None),
    ]


def test_delivery_platforms_and_write_offs_override_payment_type(spark):
    cash = json.dumps([{"payment_type_name": "Cash", "amount": 100}])
    df = create_orders_df(
        spark,
        order("a", transactions=cash),
        order("b", transactions=cash, channel_detail="gofood", order_type="GrabFood"),
        order("c", transactions=cash, channel_detail="gofood", order_type=None),
        order(
            "d",
            transactions=cash,
            discounts=discounts(("Barista", 1), ("Free MEAL", 2)),
        ),
        order(
            "e",
            transactions=cash,
            discounts=discounts(("Barista meal wastage", 1))[:-3],
        ),
        order("f", transactions=cash, discounts=discounts(("Meal for a barista", 1))),
    )
    assert sorted_tuples(
        orders.order_payments(df), "refId", "paymentMethod1", "paymentMethod"
    ) == [
        ("a", "Cash", "Cash"),
        ("b", "GrabFood - Delivery", "GrabFood - Delivery"),
        ("c", "Cash", "Cash"),
        ("d", "Cash", "Barista Drink & Snack (100%)"),
        ("e", "Cash", "Wastage"),
        ("f", "Cash", "Cash"),
    ]


def test_item_level_classification_detects_more_cancellations_and_deliveries(spark):
    df = create_orders_df(
        spark,
        order("a", status="cancelled", channel_detail="grab", order_type="Food"),
        order("b", status="Cancelled", channel_detail=None, order_type="grabfood"),
        order("c", status=None, payment_status="refunded"),
    )
    columns = (
        "refId",
        "paymentStatus",
        "paymentStatus_item",
        "orderType",
        "orderType_item",
    )
    assert sorted_tuples(orders.classify_orders(df), *columns) == [
        ("a", "CANCELLED", "CANCELLED", "Delivery", "Offline"),
        ("b", "COMPLETED", "CANCELLED", "Offline", "Delivery"),
        ("c", "COMPLETED", "CANCELLED", "Offline", "Offline"),
    ]


def test_gofood_discount_differs_between_order_and_item_facts(spark):
    order_discounts = discounts(("Club", 60))
    df = create_orders_df(
        spark,
        order(
            "a",
            500,
            channel_detail="gofood",
            total_discount_amount=100,
            discounts=order_discounts,
        ),
    )
    assert sorted_tuples(orders.order_money(df), "discount", "total") == [
        approx((111, 389))
    ]
    assert sorted_tuples(
        orders.compute_order_amounts_item_form(df), "discount", "total"
    ) == [(60, 440)]


def test_null_discount_amount_propagates_to_discount_but_not_total(spark):
    amounts = {"total_discount_amount": None, "total_promotion_amount": 5}
    df = create_orders_df(
        spark,
        order("counter", **amounts),
        order("gofood", channel_detail="gofood", **amounts),
        order("untaxed", total_tax_amount=None),
    )
    assert sorted_tuples(
        orders.order_money(df), "refId", "subTotal", "discount", "total"
    ) == [
        ("counter", 100, None, 95),
        ("gofood", 100, None, 100),
        ("untaxed", None, 0, 100),
    ]


def test_promo_slots_keep_first_three_entries_and_sum_all(spark):
    two_promotions = promotions(("X", 4), ("W", 8))
    df = create_orders_df(
        spark,
        order("a", discounts=discounts(("Z", 1), ("Y", 2)), promotions=two_promotions),
        order("twice", discounts=discounts(("B", 1), ("A", 2))),
        order("twice", promotions=promotions((None, 4))),
        order("without"),
    )
    assert sorted_tuples(build_order_promo_slots(df).drop("gofood_flag")) == [
        ("a", "Z", 1, "Y", 2, "X", 4, 15),
        ("twice", None, 4, "B", 1, "A", 2, 7),
    ]


def test_order_fact_matches_schema_and_sums_quantities_across_duplicates(
    spark, settings
):
    settings({TILL_SYSTEM_SETTING: "Counter 2"})
    details_json = json.dumps(
        [{"product_type": "Fresh Food"}, {"product_type": "Seafood"}, 3]
    )
    duplicate_order = order("twice", order_details=details_json)
    fact = order_fact(
        create_orders_df(spark, duplicate_order, duplicate_order, order("unlisted"))
    )
    assert fact.dtypes == list(ORDER_FACT.items())
    assert len(fact.columns) == 80
    assert sorted_tuples(fact, "refId", "items_qty", "food_qty", "userPlatform") == [
        ("twice", 6, 2, "Counter 2"),
        ("twice", 6, 2, "Counter 2"),
        ("unlisted", None, None, "Counter 2"),
    ]
