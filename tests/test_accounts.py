"""Tests for the month-end reports, using small inputs with hand-calculated expected results."""

from __future__ import annotations

from tests.comparing import sorted_tuples
from tests.rows import discounts, order, make_product_line, update, write_tables
from tillbook.plans import accounts


def test_detects_invoice_number_gaps_and_reuse_across_partitions(answer, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    references = [
        "A-1",
        "A-002",
        "A-2",
        "A-30",
        "A-31",
        "a-9",
        "5",
        "7",
        "A-",
        "A-9\n",
        None,
    ]
    references += ["9" + "0" * 18, "9" + "0" * 17 + "3"]
    orders = [order(str(i), order_reference=ref) for i, ref in enumerate(references)]
    late_references = [
        "A-0",
        "A-30",
        "A-40",
        "A-003",
        *(f"A-{number}" for number in range(3, 23)),
    ]
    updates = [
        update(i, order("late", order_reference=ref))
        for i, ref in enumerate(late_references)
    ]
    assert answer("invoice_number_audit", orders * 2, pos_order_updates=updates) == [
        ("", "gap", 6, 6, 0, 0),
        ("9", "gap", 1, 2, 0, 0),
        ("A-", "gap", 3, 29, 0, 20),
        ("A-", "reused", 2, 2, 2, 0),
    ]


def test_tax_report_covers_inclusive_and_exclusive_tax(spark, warehouse, tmp_path):
    orders = [
        order("inside", total_additional_final_amount=8),
        order("on top", total_tax_amount=30),
        order("refunded", payment_status="refunded"),
        order("undated", order_date=None),
        *[order("repeated")] * 2,
    ]
    charge_fields = {"tax_percentage": 25, "tax_amount": 1, "additional_charge": 1}
    lines = [
        make_product_line(
            str(i),
            row["order_id"],
            125,
            discounts=discounts(("Club", 25)),
            **charge_fields,
        )
        for i, row in enumerate(orders)
    ]
    data_dir = write_tables(tmp_path, pos_orders=orders, pos_order_details=lines)
    report = accounts.monthly_tax_report(spark, data_dir, warehouse.folder)
    assert sorted_tuples(report) == [("shop", "2026-03", "25", 2, 208, 30, 20, 10, 2)]
    quarantined_orders = warehouse.table("tax_held_back_orders").read()
    assert sorted_tuples(quarantined_orders) == [
        ("repeated", "repeated"),
        ("undated", "undated"),
    ]


def test_restatement_breaks_down_change_by_cause(spark, warehouse, tmp_path):
    order_amounts = {"same": 1000, "deleted": 1, "moved": 2, "status": 4, "edit": 8}
    updates = [
        update(1, {"order_id": "deleted"}, deleted=True),
        update(2, order("moved", 2, outlet_id=None)),
        update(3, order("status", 4, status="cancelled")),
        update(4, order("edit", 24)),
        update(5, order("late", 32)),
    ]
    orders = [order(order_id, amount) for order_id, amount in order_amounts.items()]
    data_dir = write_tables(tmp_path, pos_orders=orders, pos_order_updates=updates)
    assert sorted_tuples(
        accounts.sales_restatement(spark, data_dir, warehouse.folder)
    ) == [
        (None, "2026-03", 0, 0, 0, 2, 0, 0, 2, 1),
        ("shop", "2026-03", 1015, 32, -1, -2, -4, 16, 1056, 5),
    ]
    restated_orders = warehouse.table("restated_orders").read()
    assert (
        restated_orders.count() == restated_orders.filter("refId = cause").count() == 6
    )
