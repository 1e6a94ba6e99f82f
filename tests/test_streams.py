"""Tests that streams match the batch result in any arrival order and recover after a restart."""

from __future__ import annotations

import re

import pytest

from tests.comparing import assert_matches_sql, sorted_tuples
from tests.rows import (
    append_raw_file,
    make_message,
    order,
    make_product_line,
    write_tables,
)
from tests.stopping import stopped_before_commit
from tests.tangled import generate_messy_tables
from tillbook.plans import live
from tillbook.sources.fact_schemas import ORDER_FACT
from tillbook.sources.raw import RawTables
from tillbook.streaming import aggregates, running
from tillbook.streaming.sinks import upsert_aggregate
from tillbook.streaming.sources import read_stream

LIVE_TABLES = {
    "stream_order_fact": "live_order_fact",
    "stream_item_fact": "live_item_fact",
    "stream_reconciliation": "live_anomalies",
    "stream_order_line_match": "live_order_completeness",
    "stream_hourly_sales": "live_hourly_sales",
    "stream_order_state": "live_order_state",
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_mid_batch_restart_causes_no_data_loss_or_duplicates(
    spark, warehouse, tmp_path, name
):
    tables = generate_messy_tables(seed=3)
    data_dir = write_tables(tmp_path, product_master=tables.pop("product_master"))

    def ingest_batch(row_slice: slice):
        for table_name, rows in tables.items():
            append_raw_file(data_dir, table_name, rows[row_slice])
        return getattr(live, name)(spark, data_dir, warehouse.folder)

    ingest_batch(slice(12, None))
    next_version = warehouse.table(LIVE_TABLES[name]).latest().version + 1
    with stopped_before_commit(LIVE_TABLES[name], next_version):
        ingest_batch(slice(4, 12))
    assert_matches_sql(ingest_batch(slice(0, 4)), name, data_dir)


def test_single_file_is_split_into_micro_batches_and_processed_once(
    spark, warehouse, sample_dir
):
    data_dir = sample_dir("sf0.001")
    for _ in range(2):
        states_df = live.stream_order_state(spark, data_dir, warehouse.folder)
        assert warehouse.table("live_order_state").latest().version == 3
    assert_matches_sql(states_df, "stream_order_state", data_dir)


def test_late_arriving_lines_resolve_anomaly(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pos_orders=[order("mended"), order("short")],
        pos_order_details=[
            make_product_line("1", "mended", 60),
            make_product_line("2", "short", 60),
        ],
    )
    anomalies_df = live.stream_reconciliation(spark, data_dir, warehouse.folder)
    assert sorted_tuples(anomalies_df, "RefId", "Total_Difference") == [
        ("mended", -40),
        ("short", -40),
    ]

    append_raw_file(
        data_dir,
        "pos_order_details",
        [make_product_line("3", "mended", 40), make_product_line("4", "unseen")],
    )
    anomalies_df = live.stream_reconciliation(spark, data_dir, warehouse.folder)
    assert sorted_tuples(anomalies_df, "RefId", "Total_Difference") == [("short", -40)]


def test_stale_or_malformed_message_does_not_overwrite_order(
    spark, warehouse, tmp_path
):
    # The truncated payload is synthetic test data.
    malformed_message = make_message(9, '{"order_id": "a", "total_amo')
    data_dir = write_tables(
        tmp_path, pos_order_feed=[make_message(5, order("a", 50)), malformed_message]
    )
    live.stream_order_fact(spark, data_dir, warehouse.folder)
    append_raw_file(
        data_dir, "pos_order_feed", [make_message(4, order("a", 40)), malformed_message]
    )
    fact_df = live.stream_order_fact(spark, data_dir, warehouse.folder)

    assert sorted_tuples(fact_df, "refId", "message_id", "total") == [("a", 5, 50)]
    assert warehouse.table("live_order_fact").read().columns == [
        *ORDER_FACT,
        "message_id",
    ]
    rejected_df = warehouse.table("live_rejected_messages").read()
    assert sorted_tuples(rejected_df, "payload", "reason") == [
        (malformed_message["payload"], "unreadable")
    ]


def test_running_stream_picks_up_new_files_without_leaking_config(
    spark, warehouse, tmp_path, capsys
):
    raw = RawTables(spark, write_tables(tmp_path, pos_orders=[order("a")] * 3))
    hourly_sales_df = aggregates.aggregate_hourly_sales(
        read_stream(raw, warehouse, "pos_orders")
    )
    query = running.start(
        spark, upsert_aggregate(hourly_sales_df, warehouse, "live_hourly_sales")
    )
    try:
        query.processAllAvailable()
        append_raw_file(tmp_path, "pos_orders", [order("a"), order("b", 50)])
        # The first call may return after a poll that started just before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
        state_metrics = query.recentProgress[0].stateOperators[0].customMetrics
        query.explain()
    finally:
        query.stop()

    stored_df = warehouse.table("live_hourly_sales").read()
    assert sorted_tuples(stored_df, "order_count", "nett_sales") == [(2, 150)]
    plan = capsys.readouterr().out
    assert "partial_min" in plan and not re.search("Python|Arrow", plan)
    assert any(name.startswith("rocksdb") for name in state_metrics)
    assert not any(spark.conf.get(key, None) for key in running.STATE_STORE_SETTINGS)
