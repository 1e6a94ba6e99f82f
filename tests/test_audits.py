"""Tests for the audit queries, using small inputs with hand-calculated expected results."""

from __future__ import annotations

from tests.rows import (
    NOON,
    make_bundle_line,
    discounts,
    make_product_master_row,
    make_modifier_line,
    order,
    make_payments_json,
    make_product_line,
    promotions,
)
from tillbook.operators.causes import CAUSES

DAY = NOON.date()


def test_recon_daily_summary(answer):
    orders = [
        order(order_id, transactions=make_payments_json(("Cash", 100)))
        for order_id in "abcd"
    ]
    lines = [
        make_product_line("1", "a", 110),
        make_product_line("2", "b", 90),
        make_product_line("3", "c", 100),
    ]
    assert answer("recon_daily_summary", orders, lines) == [
        (DAY, "Cash", 4, 3, 0.75, 1, 120, 0, 120, 0)
    ]


def test_recon_anomaly_causes(answer):
    overrides = {
        "no_date": {"order_date": None},
        "status_conflict": {"payment_status": "refunded"},
        "taxed": {"total_tax_amount": 11},
        "gofood_uplift": {"channel_detail": "gofood", "total_discount_amount": 10},
        "null_amount": {"total_promotion_amount": None},
    }
    cause_names = (*CAUSES, "unexplained")
    orders = [
        order(name, **overrides.get(name, {}))
        for name in (*cause_names, "repeated_rows", "sound")
    ]
    lines = [
        make_product_line(name, name, 1, tax_amount=1)
        for name in cause_names
        if name != "no_items"
    ]
    lines += [
        make_modifier_line("stray", "lost_money", None, 5),
        make_product_line("doubled", "master_fanout", 1, sku="TWICE"),
        make_product_line("whole", "sound"),
    ]
    actual = answer(
        "recon_anomaly_causes",
        orders,
        lines,
        [make_product_master_row("TWICE", "Tea")] * 2,
    )
    assert actual == sorted(
        (name, *(flag == name for flag in cause_names)) for name in cause_names
    )


def test_recon_drilldown(answer):
    orders = [
        order("shown", channel_detail="GoFood", total_discount_amount=15),
        order("matched", channel_detail="GoFood", total_discount_amount=5),
        order("counter"),
    ]
    lines = [
        make_product_line(order_id, order_id, discounts=discounts(("Club", 5)))
        for order_id in ("matched", "counter")
    ]
    lines += [
        make_product_line("1", "shown", 60, discounts=discounts(("Club", 5))),
        make_product_line("2", "shown", 40, promotions=promotions(("Happy", 15))),
    ]
    assert answer("recon_drilldown", orders, lines) == [
        ("shown", DAY, "COF0001", "Latte", None, "Club", 5, 0, 55, 0.25, 15, 5, -5),
        ("shown", DAY, "COF0001", "Latte", None, "Happy", 15, 0, 25, 0.75, 15, 5, -5),
        ("shown", DAY, "OTH0019", "Small Paper Bag", None, None, 0, 0, 0, 0, 15, 5, -5),
    ]


def test_fact_rule_differences(answer):
    gofood_fields = {"channel_detail": "gofood", "discounts": discounts(("Club", 30))}
    orders = [
        order("same"),
        order("case", status="Cancelled"),
        order("go", order_type=None, **gofood_fields),
    ]
    diff_columns = "orderType,discount,total"
    assert answer("fact_rule_differences", orders) == [
        (
            "case",
            "paymentStatus",
            "COMPLETED",
            "CANCELLED",
            "Offline",
            "Offline",
            0,
            0,
            100,
            100,
        ),
        (
            "go",
            diff_columns,
            "COMPLETED",
            "COMPLETED",
            "Offline",
            "Delivery",
            0,
            30,
            100,
            70,
        ),
    ]


def test_dropped_lines(answer):
    lines = [
        make_product_line("drink", "a"),
        make_modifier_line("folded", "a", "drink", 1),
        *[make_modifier_line("other sku", "a", "drink", 2, sku="TEA")] * 2,
        make_modifier_line("chained", "a", "folded", 3),
        make_bundle_line("void", "a", 4),
        make_modifier_line("zero", "missing", "void", 5, quantity=0),
        make_product_line("orphan", "missing", None),
    ]
    assert answer("dropped_lines", [order("a")] * 2, lines) == [
        ("a", "chained", "COF0001", "no_parent", 3),
        *[("a", "other sku", "TEA", "sku_mismatch", 2)] * 2,
        ("a", "void", "BND0001", "empty_bundle", 4),
        ("missing", "orphan", "COF0001", "no_order", None),
    ]


def test_unallocated_charges(answer):
    orders = [
        order("a", total_tax_amount=11, total_additional_final_amount=2),
        order("b", total_tax_amount=-3, total_additional_final_amount=None),
    ]
    lines = [
        make_product_line("1", "a", tax_amount=4),
        make_modifier_line("2", "a", "1", tax_amount=-4, additional_charge=1),
    ]
    assert answer("unallocated_charges", orders, lines) == [
        ("a", "tax", 11, "no_weight", 2),
        ("b", "tax", -3, "no_lines", 0),
    ]


def test_embedded_lines_check(answer):
    embedded_lines = '[{"order_detail_id": "both"}, {"order_detail_id": "option"}, {}]'
    lines = [make_product_line(line_id, "a") for line_id in ("both", "extra", "extra")]
    lines += [
        make_modifier_line("option", "a", "both"),
        make_product_line("orphan", "missing"),
    ]
    assert answer(
        "embedded_lines_check", [order("a", order_details=embedded_lines)], lines
    ) == [
        ("a", "extra", "not_listed"),
        ("a", "option", "not_stored"),
        ("missing", "orphan", "no_order"),
    ]


def test_payment_balance_check(answer):
    orders = [
        order("exact", transactions=make_payments_json(("Cash", "100.00"))),
        order("four", transactions=make_payments_json(*[("Cash", 25)] * 4)),
        order("short", transactions=make_payments_json(("Cash", 90), ("Card", "5d"))),
        order("unpaid", 0.125),
        order("void", status="cancelled"),
    ]
    assert answer("payment_balance_check", orders) == [
        ("four", "shop", 4, 100, 100, 25, 0),
        ("short", "shop", 2, 100, 90, 0, -10),
        ("unpaid", "shop", 0, 0.125, 0, 0, -0.13),
    ]


def test_promo_totals_check(answer):
    promo_fields = {"total_promotion_amount": 6, "promotions": promotions(("Happy", 6))}
    orders = [
        order("agrees", **promo_fields),
        order("bare", total_discount_amount=None, **promo_fields),
    ]
    lines = [
        make_modifier_line("1", "agrees", None, discounts=discounts(("Club", 3)))
    ] * 2
    assert answer("promo_totals_check", orders, lines) == [("bare", "pos", 6, 6, 0)]


def test_line_roles(answer):
    lines = [
        *[make_product_line("deal", "a", sku=None, product_name="Buy 1\nGet 1")] * 2,
        make_product_line(
            "inside", "b", parent_order_detail_id="deal", product_name="buy 1 get 1"
        ),
        make_modifier_line(
            "option", "b", "inside", sku="BND0001", product_modifier_id=""
        ),
    ]
    assert answer("line_roles", [], lines) == [
        *[("a", "deal", None, "Buy 1\nGet 1", "bundle", False)] * 2,
        ("b", "inside", "COF0001", "buy 1 get 1", "plain", True),
        ("b", "option", "BND0001", "Option", "modifier", False),
    ]


def test_item_promo_totals(answer):
    lines = [
        make_bundle_line("duo", "a", promotions=promotions(("GoFood Promotion", 10))),
        *(
            make_modifier_line(line_id, "a", "duo", discounts=discounts(("Unseen", 1)))
            for line_id in "12"
        ),
        make_product_line(
            "3", "a", discounts=discounts(("Duo", 1), ("Club", "n/a")), promotions="[7]"
        ),
    ]
    assert answer("item_promo_totals", [order("a")], lines) == [
        ("a", 1, None, 0),
        ("a", 2, "Club", 0),
        ("a", 3, "Duo", 21),
    ]
