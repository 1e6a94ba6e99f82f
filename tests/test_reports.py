"""Tests for the sales reports, using small inputs and hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime

from tests.rows import (
    discounts,
    make_product_master_row,
    make_modifier_line,
    order,
    make_payments_json,
    make_product_line,
    promotions,
)


def order_date_on(month: int, day: int) -> dict:
    return {"order_date": datetime(2026 if month < 7 else 2025, month, day, 9)}


def test_daily_outlet_sales(answer):
    orders = [
        order(
            "a", 100, **order_date_on(3, 1), total_tax_amount=10, order_details="[1, 2]"
        ),
        order("b", 60, **order_date_on(3, 1), total_discount_amount=20),
        order("c", 999, **order_date_on(3, 7), status="cancelled"),
        *[order("d", 5, **order_date_on(3, 8), order_details="[1]")] * 2,
        order("undated", order_date=None),
    ]
    assert answer("daily_outlet_sales", orders) == [
        ("shop", date(2026, 3, 1), 2, 0, 170, 20, 10, 150, 2, 75, 150),
        ("shop", date(2026, 3, 7), 0, 1, 0, 0, 0, 0, 0, None, 150),
        ("shop", date(2026, 3, 8), 1, 0, 10, 0, 0, 10, 4, 10, 10),
    ]


def test_monthly_sales_rollup(answer):
    orders = [
        order("a", 100, customer_id="regular", total_discount_amount=10),
        order("b", 50, customer_id="regular", outlet_id=None),
        order("c", 7, order_date=None, channel_detail="grabfood"),
        order("d", status="cancelled"),
    ]
    assert answer("monthly_sales_rollup", orders) == [
        ("all", None, None, None, 3, 1, 10, 147),
        ("month", None, None, None, 1, 0, 0, 7),
        ("month", "2026-03", None, None, 2, 1, 10, 140),
        ("store", None, "Delivery", "shop", 1, 0, 0, 7),
        ("store", "2026-03", "Offline", None, 1, 1, 0, 50),
        ("store", "2026-03", "Offline", "shop", 1, 1, 10, 90),
        ("type", None, "Delivery", None, 1, 0, 0, 7),
        ("type", "2026-03", "Offline", None, 2, 1, 10, 140),
    ]


def test_weekly_channel_growth(answer):
    orders = [
        order("a", 20, **order_date_on(12, 28)),
        order(
            "b", 30, **order_date_on(12, 29), channel_detail="gofood", order_type=None
        ),
        order("c", 10, **order_date_on(1, 4), channel_detail="GoFood"),
        order("d", 0, **order_date_on(1, 12)),
    ]
    assert answer("weekly_channel_growth", orders) == [
        ("gofood", "2026-01", 1, 10, 0.25, None),
        ("offline", "2025-52", 1, 20, 1, None),
        ("offline", "2026-01", 1, 30, 0.75, 1.5),
        ("offline", "2026-03", 1, 0, None, None),
    ]


def test_payment_mix(answer):
    orders = [
        order(
            "a",
            transactions=make_payments_json(
                ("Cash", 10), ("Cash", "20"), (None, "n/a"), ("Card", 25)
            ),
        ),
        order("b", transactions=make_payments_json(("Cash", 45))),
        order("c", transactions=make_payments_json(("Cash", 99)), status="cancelled"),
    ]
    assert answer("payment_mix", orders) == [
        ("shop", "2026-03", None, 1, 1, 1, 0, 0),
        ("shop", "2026-03", "Card", 1, 1, 1, 25, 0.25),
        ("shop", "2026-03", "Cash", 3, 2, 2, 75, 0.75),
    ]


def test_promo_performance(answer):
    orders = [
        order(
            "a",
            100,
            customer_id="x",
            discounts=discounts(("Club", 10), ("Club", 5), (None, 9)),
        ),
        order("b", 20, discounts=discounts(("Club", 15))),
        order("c", None, promotions=promotions(("Club", 4))),
    ]
    assert answer("promo_performance", orders) == [
        ("2026-03", "discount", "Club", 3, 2, 1, 30, 120, 0.25),
        ("2026-03", "promotion", "Club", 1, 1, 0, 4, 0, None),
    ]


def test_wastage_and_staff_meals(answer):
    orders = [
        order("both", 10, discounts=discounts(("Barista Meal", 1), ("WASTAGE", 1))),
        order("meal", 15, discounts="barista's meal"),
        order("neither", 75, discounts="meal of a barista"),
    ]
    assert answer("wastage_and_staff_meals", orders) == [
        ("shop", "2026-03", 1, 1, 100, 10, 15, 0.25)
    ]


def test_customer_cohorts(answer):
    orders = [
        order("a", 1, **order_date_on(12, 31), customer_id="loyal"),
        order("b", 2, **order_date_on(12, 1), customer_id="once"),
        *[order("c", 4, **order_date_on(2, 1), customer_id="loyal")] * 2,
        order("d", 9, **order_date_on(12, 5), customer_id="late", status="cancelled"),
        order("e", None, **order_date_on(1, 5), customer_id="late"),
        order("anonymous"),
    ]
    assert answer("customer_cohorts", orders) == [
        ("2025-12", 0, 2, 2, 3, 1),
        ("2025-12", 2, 1, 1, 8, 0.5),
        ("2026-01", 0, 1, 1, 0, 1),
    ]


def test_top_products_per_outlet(answer):
    lines = [make_product_line(str(n), "a", 5, sku=f"COF00{n}") for n in range(10, 22)]
    lines += [
        make_product_line("more", "b", 8, sku="COF0021-L", quantity=2),
        make_product_line("no", "c", quantity=9),
    ]
    orders = [order("a"), order("b"), order("c", payment_status="refunded")]
    assert answer("top_products_per_outlet", orders, lines) == [
        ("shop", "2026-03", 1, "COF0021", 3, 13, 2),
        *(
            ("shop", "2026-03", rank, f"COF00{rank + 8}", 1, 5, 1)
            for rank in range(2, 11)
        ),
    ]


def test_category_monthly_sales(answer):
    lines = [
        make_product_line("1", "a", 50, discounts=discounts(("x", 5))),
        make_product_line("2", "a", 7, sku="NEW"),
    ]
    master = [
        make_product_master_row("COF0001", category)
        for category in ("Milk", "Coffee", None)
    ]
    master.append(make_product_master_row("NEW", "Tea", country="SG"))
    assert answer("category_monthly_sales", [order("a")], lines, master) == [
        ("2026-03", "Offline", "Coffee", 1, 5, 45, 1),
        ("2026-03", "Offline", "Unmapped", 2, 0, 7, 1),
    ]


def test_variant_mix(answer):
    lines = [make_product_line(line_id, "a", quantity=2) for line_id in "123"]
    lines += [make_product_line("4", "a", sku="COF0001-L")]
    lines += [
        make_modifier_line(f"milk {parent_id}", "a", parent_id, product_name="Oat Milk")
        for parent_id in "12"
    ]
    assert answer("variant_mix", [order("a")], lines) == [
        ("COF0001", "variantMilkType", "Oat Milk", 2, 4, 0.5),
        ("COF0001", "variantSize", "Large", 1, 1, 0.25),
    ]


def test_master_coverage(answer):
    lines = [
        make_product_line("1", "a", 10),
        make_product_line("2", "a", 20),
        make_product_line("3", "a", 4, sku=None),
    ]
    master = [
        *[make_product_master_row("COF0001", "Coffee")] * 3,
        make_product_master_row("OTH0019", None),
        make_product_master_row(None, "None"),
    ]
    assert answer("master_coverage", [order("a")], lines, master) == [
        (None, "missing", 0, 1, 4, 0),
        ("COF0001", "repeated", 3, 2, 30, 60),
        ("OTH0019", "ok", 1, 1, 0, 0),
    ]


def test_line_categories(answer):
    lines = [
        make_product_line("1", "a", sku="COF0001-R"),
        make_product_line("2", "a", sku="TEA"),
        make_modifier_line("3", "a", "1"),
    ]
    master = [
        make_product_master_row("COF0001", "Coffee"),
        make_product_master_row("COF0001", None),
        make_product_master_row("TEA", "Tea", "id"),
    ]
    assert answer("line_categories", [], lines, master) == [
        ("a", "1", "COF0001-R", "COF0001", None, True),
        ("a", "1", "COF0001-R", "COF0001", "Coffee", True),
        ("a", "2", "TEA", "TEA", None, False),
    ]
