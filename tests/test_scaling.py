"""Tests for scan volume, shuffle volume and task skew, based on recorded runtime metrics."""

from __future__ import annotations

from pathlib import Path
from statistics import median

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql
from tests.recording import recorded
from tests.rows import (
    make_bundle_line,
    append_raw_file,
    make_modifier_line,
    order,
    make_product_line,
    update,
    write_tables,
)
from tillbook.plans import live, upkeep
from tillbook.plans.catalog import QUERIES
from tillbook.support import skew

# Force large-table plans: broadcast only the product master and don't coalesce partitions.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
FULL_PLAN_SETTINGS = {
    "spark.sql.maxMetadataStringLength": "2000",
    "spark.sql.debug.maxToStringFields": "99",
}

# Rows that a stuck POS terminal resends repeatedly, followed by the parent rows they reference.
SKEWED_ROWS = {
    "product": ("pos_order_details", make_product_line("stuck", "hot", tax_amount=1.0)),
    "component": (
        "pos_order_details",
        make_modifier_line("stuck", "giver", "duo", 5.0),
    ),
    "order": (
        "pos_orders",
        order("lineless", order_details='[{"product_type": "Food"}]'),
    ),
}
CONTEXT_ROWS = {
    "pos_orders": [order("hot", total_tax_amount=9.0), order("giver")],
    "pos_order_details": [make_bundle_line("duo", "hot")],
    "product_master": [],
}


@pytest.mark.parametrize(
    ("query", "stuck"),
    [
        ("order_fact", "order"),
        ("line_proration", "product"),
        ("extract_order_details", "product"),
        ("extract_order_details", "order"),
        ("item_fact", "product"),
        ("item_fact", "component"),
        ("item_fact", "order"),
        ("dropped_lines", "component"),
    ],
)
def test_tasks_stay_balanced_when_a_third_of_rows_are_duplicates(
    spark, settings, sample_dir, tmp_path, query, stuck
):
    tables = {
        table_name: pq.read_table(
            Path(sample_dir("sf0.01"), f"{table_name}.parquet")
        ).to_pylist()
        + rows
        for table_name, rows in CONTEXT_ROWS.items()
    }
    table_name, row = SKEWED_ROWS[stuck]
    n_duplicates = len(tables[table_name]) // 2
    tables[table_name] += [row] * n_duplicates
    data_dir = write_tables(tmp_path, **tables)

    settings(LARGE_TABLE_SETTINGS)
    with recorded(spark, tmp_path) as metrics:
        result = QUERIES[query](spark, data_dir).toArrow()
    large_stages = [
        task_rows
        for task_rows in metrics.shuffled_rows(16)
        if sum(task_rows) > n_duplicates
    ]
    assert large_stages
    for task_rows in large_stages:
        assert max(task_rows) <= 3 * median(task_rows)
    assert_matches_sql(result, query, data_dir)


@pytest.mark.parametrize("query", ["order_fact", "item_fact", "extract_order_details"])
def test_results_are_unchanged_when_every_duplicate_key_is_split(
    spark, monkeypatch, tangled_dir, query
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "HOT_KEYS_PER_PARTITION", 1000)
    assert_matches_sql(QUERIES[query](spark, tangled_dir), query, tangled_dir)


def test_fact_builds_stay_within_scan_and_shuffle_limits(
    spark, settings, sample_dir, tmp_path
):
    settings(LARGE_TABLE_SETTINGS | FULL_PLAN_SETTINGS)
    with recorded(spark, tmp_path) as item_metrics:
        QUERIES["item_fact"](spark, sample_dir("sf0.01")).toArrow()
    assert len(item_metrics.scans_of("pos_order_details")) == 3
    assert item_metrics.shuffles() <= 16

    with recorded(spark, tmp_path) as order_metrics:
        QUERIES["order_fact"](spark, sample_dir("sf0.01")).toArrow()
    n_orders = pq.read_metadata(f"{sample_dir('sf0.01')}/pos_orders.parquet").num_rows
    assert order_metrics.rows_scanned("pos_orders", "order_details") == n_orders
    plan = " ".join(node["simpleString"] for node in order_metrics.nodes())
    assert plan.count("concat([, order_details") == 1


def write_history_files(data_dir: str, n_files: int) -> None:
    """Write 20 orders per file. The first order's bundle has a component in the second file."""
    for file_index in range(n_files):
        order_ids = [f"{file_index}/{n}" for n in range(20)]
        lines = [
            make_product_line(f"line {order_id}", order_id) for order_id in order_ids
        ]
        lines += [
            make_bundle_line("duo", "0/0"),
            make_modifier_line("part", "1/0", "duo"),
        ][file_index : file_index + 1]
        append_raw_file(data_dir, "pos_orders", list(map(order, order_ids)))
        append_raw_file(data_dir, "pos_order_details", lines)


def test_refresh_scans_only_files_with_linked_orders(
    spark, settings, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path)
    write_history_files(data_dir, n_files=20)
    upkeep.item_fact_refresh(spark, data_dir, warehouse.folder)

    append_raw_file(
        data_dir,
        "pos_detail_updates",
        [update(1, make_modifier_line("part", "1/0", "duo", 7))],
    )
    settings(FULL_PLAN_SETTINGS)
    with recorded(spark, tmp_path) as metrics:
        fact_df = upkeep.item_fact_refresh(spark, data_dir, warehouse.folder)
    assert metrics.rows_scanned("pos_order_details", "total_order_amount") == 2 * 21
    assert metrics.rows_scanned("pos_orders", "total_order_amount") == 2 * 20
    assert_matches_sql(fact_df, "item_fact_refresh", data_dir)


def test_micro_batch_scans_only_batches_with_linked_orders(
    spark, settings, warehouse, tmp_path
):
    def ingest_batch(orders, lines):
        append_raw_file(tmp_path, "pos_orders", orders)
        append_raw_file(tmp_path, "pos_order_details", lines)
        return live.stream_item_fact(spark, data_dir, warehouse.folder)

    data_dir = str(tmp_path)
    append_raw_file(tmp_path, "product_master", [])
    ingest_batch([order("holder")], [make_bundle_line("duo", "holder")])
    unrelated_ids = [str(n) for n in range(500)]
    ingest_batch(
        list(map(order, unrelated_ids)),
        [make_product_line(order_id, order_id) for order_id in unrelated_ids],
    )

    settings(FULL_PLAN_SETTINGS)
    with recorded(spark, tmp_path) as metrics:
        fact_df = ingest_batch(
            [order("giver")], [make_modifier_line("part", "giver", "duo", 7)]
        )
    assert 0 < metrics.rows_scanned("live_item_fact_inputs", "total_order_amount") <= 8
    assert_matches_sql(fact_df, "stream_item_fact", write_tables(tmp_path))
