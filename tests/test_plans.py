"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.recording import recorded
from tests.rows import (
    make_bundle_line,
    append_raw_file,
    make_modifier_line,
    order,
    make_product_line,
    write_tables,
)
from tillbook.operators import audits, extracts, items, sales
from tillbook.operators.item_fact import item_sales
from tillbook.operators.order_fact import order_fact
from tillbook.operators.promotions import build_order_promo_slots
from tillbook.operators.proration import line_proration
from tillbook.operators.reconciliation import aggregate_item_fact
from tillbook.plans.catalog import QUERIES
from tillbook.sources.raw import RawTables

# Make Spark shuffle a few thousand rows the way it would a large table.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "1m",
}

SKEWED_KEY_JOBS = {
    "proration": lambda raw: line_proration(raw.lines, raw.orders),
    "bundles": lambda raw: items.build_bundle_items(raw.lines, raw.orders),
    "item totals": lambda raw: aggregate_item_fact(item_sales(raw.lines, raw.orders)),
    "order fact": lambda raw: order_fact(raw.orders),
    "cohorts": lambda raw: sales.customer_cohorts(raw.orders),
    "dropped lines": lambda raw: audits.dropped_lines(raw.lines, raw.orders),
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def hot_keys(spark, tmp_path_factory):
    """Raw tables skewed by a huge bundle, a heavily duplicated order ID and a walk-in account."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("hot"),
        pos_orders=[order("catering")],
        pos_order_details=[make_bundle_line("platter", "catering")],
    )
    for file_index in range(8):
        row_ids = range(file_index * 1000, (file_index + 1) * 1000)
        components = [
            make_modifier_line(f"part {n}", "catering", "platter", n / 7)
            for n in row_ids
        ]
        orphans = [
            make_modifier_line(f"stray {n}", "catering", None, n / 7) for n in row_ids
        ]
        hot_order = order("stuck", customer_id="walk-in", order_details="[1]")
        duplicates = [hot_order | {"total_amount": n / 7} for n in row_ids]
        append_raw_file(
            data_dir,
            "pos_order_details",
            [
                *components,
                *orphans,
                make_product_line(f"line {file_index}", str(file_index)),
            ],
        )
        append_raw_file(
            data_dir,
            "pos_orders",
            [*duplicates, order(str(file_index), customer_id=str(file_index))],
        )
    return RawTables(spark, data_dir)


@pytest.mark.parametrize("job", SKEWED_KEY_JOBS)
def test_hot_key_is_split_across_tasks(
    spark, settings, plan_of, hot_keys, tmp_path, job
):
    settings(LARGE_TABLE_SETTINGS)
    with recorded(spark, tmp_path) as metrics:
        result_df = SKEWED_KEY_JOBS[job](hot_keys)
        result_df.collect()
    # Each hot key has at least 8,000 rows; every task must receive fewer than half that many.
    max_task_rows = max(map(max, metrics.shuffled_rows(8)))
    assert 0 < max_task_rows < 4000
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(result_df, "simple"))


def test_promo_slots_are_limited_before_shuffle(plan_of, hot_keys):
    plan = plan_of(build_order_promo_slots(hot_keys.orders), "simple")
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_extract_pushes_down_filter_and_prunes_columns(plan_of, hot_keys):
    plan = plan_of(
        extracts.extract_lines_since(hot_keys.lines, hot_keys.orders, date(2026, 3, 1))
    )
    assert "GreaterThanOrEqual(order_date,2026-03-01T00:00)" in plan
    assert "struct<order_id:string,order_date:timestamp_ntz>" in plan


def test_published_fact_scan_prunes_date_partitions(plan_of, warehouse, hot_keys):
    fact_df = warehouse.publish("order_fact", order_fact(hot_keys.orders))
    recent_df = extracts.extract_report_since(fact_df, date(2026, 3, 1))
    assert re.search(
        r"PartitionFilters: .*localDate.* >= 2026-03-01", plan_of(recent_df)
    )


@pytest.mark.parametrize(
    ("query", "lists"),
    [
        ("monthly_sales_rollup", 0),
        ("order_payments", 1),
        ("order_item_counts", 1),
        ("payment_mix", 1),
        ("payment_balance_check", 1),
        ("bundle_promotions", 1),
        ("line_promo_amounts", 2),
        ("promo_performance", 2),
        ("promo_totals_check", 4),
    ],
)
def test_each_required_json_array_is_parsed_once(
    spark, plan_of, hot_keys, query, lists
):
    assert (
        plan_of(QUERIES[query](spark, hot_keys.folder), "simple").count("from_json")
        == lists
    )
