"""Tests for batch job output, recovery after interruption, idempotency and incremental loads."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, minute

from tests.comparing import assert_matches_sql, assert_rows_equal, sorted_tuples
from tests.rows import (
    make_bundle_line,
    append_raw_file,
    make_message,
    make_modifier_line,
    order,
    make_product_line,
    update,
    write_tables,
)
from tests.stopping import stopped_before_commit
from tests.tangled import generate_messy_tables
from tillbook.jobs import backfill, merging
from tillbook.jobs.reporting import DATASETS
from tillbook.plans import reporting, sales, upkeep
from tillbook.sources import schemas
from tillbook.sources.raw import RawTables, SchemaError
from tillbook.sources.warehouse import EXTRACTS


def test_interrupted_reporting_run_resumes_unfinished_datasets(
    spark, warehouse, tangled_dir
):
    def run(start=date(2026, 3, 1)):
        return reporting.reporting_run(spark, tangled_dir, warehouse.folder, start)

    def count_writes():
        return {
            name: len(warehouse.dataset(name).unused_folders()) + 1 for name in DATASETS
        }

    with stopped_before_commit("reconciliation_report", version=1):
        run()
    assert warehouse.table("item_fact").exists()
    assert not warehouse.table("reconciliation_report").exists()

    assert_matches_sql(run(), "reporting_run", tangled_dir)
    assert_matches_sql(run(), "reporting_run", tangled_dir)
    # Expect one write per dataset, plus the interrupted run's uncommitted report write.
    expected_writes = dict.fromkeys(DATASETS, 1) | {"reconciliation_report": 2}
    assert count_writes() == expected_writes
    for name in DATASETS:
        assert_matches_sql(warehouse.dataset(name).read(), name, tangled_dir)

    run(start=date(2026, 1, 1))
    assert count_writes() == expected_writes | dict.fromkeys(EXTRACTS, 2)


def test_reporting_run_writes_nothing_on_schema_error(spark, warehouse, tmp_path):
    append_raw_file(tmp_path, "pos_orders", [order("a")])
    pq.write_table(
        pa.table({"sic": [1], "country": ["ID"]}), tmp_path / "product_master.parquet"
    )
    with pytest.raises(SchemaError) as exc_info:
        reporting.reporting_run(spark, str(tmp_path), warehouse.folder)
    for expected_text in (
        "pos_order_details cannot",
        "sic should be string",
        "category_1 should be",
    ):
        assert expected_text in str(exc_info.value)
    assert not Path(warehouse.folder).exists()


def test_empty_tables_produce_empty_datasets(spark, tmp_path):
    summary = reporting.reporting_run(spark, write_tables(tmp_path))
    assert sorted_tuples(summary, "row_count", "order_count") == [(0, 0)] * len(
        DATASETS
    )


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    raw = RawTables(spark, write_tables(tmp_path))
    before = raw.fingerprint("pos_orders")
    assert raw.fingerprint("pos_orders") == before
    append_raw_file(tmp_path, "pos_orders", [order("a")])
    assert raw.fingerprint("pos_orders") != before


def test_rerun_overwrites_report_and_sorts_by_date_descending(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path, pos_orders=[order("z"), order("a", order_date=None)]
    )
    reporting.reconciliation_report(spark, data_dir, warehouse.folder)
    append_raw_file(
        data_dir,
        "pos_orders",
        [order("y"), order("b", order_date=datetime(2025, 1, 1))],
    )
    report = reporting.reconciliation_report(spark, data_dir, warehouse.folder)
    assert [row.RefId for row in report.collect()] == ["y", "z", "b", "a"]


def test_feed_loads_latest_valid_message_per_order_idempotently(
    spark, warehouse, tmp_path
):
    # The malformed messages are synthetic test data.
    lines = [
        make_product_line("", "ignored"),
        7,
        make_product_line("kept", "ignored", "12.5", quantity="n/a"),
    ]
    valid_message = make_message(
        2, order("a", total_amount="90.00", lines=lines, till={"offline": True})
    )
    feed = [
        make_message(1, order("a", lines=[make_product_line("old", "a")])),
        valid_message,
        valid_message,
        make_message(3, order("a", total_tax_amount={"value": 1})),
        make_message(4, order("b", order_date="2026-02-30T10:00:00")),
        make_message(5, order("b", closed_date="2026-03-01 10:00:00")),
        make_message(6, order("b") | {"order_id": 12}),
        make_message(7, valid_message["payload"] + "}"),
        make_message(8, None),
    ]
    data_dir = write_tables(tmp_path, pos_order_feed=feed)
    for _ in range(2):
        outcomes = upkeep.feed_load_orders(spark, data_dir, warehouse.folder)
        loaded_lines = upkeep.feed_load_lines(spark, data_dir, warehouse.folder)

    rejection_reasons = [
        "bad_amount",
        "bad_date",
        "bad_date",
        "no_order_id",
        "unreadable",
        "unreadable",
    ]
    expected = ["superseded", "loaded", *rejection_reasons]
    assert sorted_tuples(outcomes, "message_id", "outcome") == list(
        enumerate(expected, start=1)
    )
    assert sorted_tuples(
        loaded_lines, "line_number", "order_id", "total_order_amount", "quantity"
    ) == [(3, "a", 12.5, None)]
    tables = {name: warehouse.table(name).read() for name in warehouse.published()}
    assert tables["feed_orders"].dtypes == list(schemas.ORDERS.items())
    assert tables["feed_order_details"].dtypes == list(schemas.LINES.items())
    assert sorted_tuples(tables["feed_orders"], "order_id", "total_amount") == [
        ("a", 90)
    ]
    assert sorted_tuples(tables["feed_rejected_lines"], "line_number") == [(1,), (2,)]
    assert sorted_tuples(
        tables["feed_rejected_messages"], "message_id", "payload", "reason"
    ) == [
        (message["message_id"], message["payload"], reason)
        for message, reason in zip(feed[3:], rejection_reasons, strict=True)
    ]


def test_feed_load_preserves_json_array_content(spark, tmp_path):
    discount_entries = [{"discount_name": 'Soirée "A"', "discount_amount": "5d"}, None]
    payload = order(
        "a",
        lines=[
            make_product_line("p", "a", discounts=discount_entries, promotions="none")
        ],
    )
    data_dir = write_tables(tmp_path, pos_order_feed=[make_message(1, payload)])
    (line,) = upkeep.feed_load_lines(spark, data_dir).collect()
    assert (json.loads(line.discounts), line.promotions) == (discount_entries, None)


@pytest.mark.parametrize(
    ("validate", "subject", "table", "key"),
    [
        (upkeep.validate_orders, "orders", "pos_orders", "order_id"),
        (
            upkeep.validate_order_details,
            "order_details",
            "pos_order_details",
            "order_detail_id",
        ),
    ],
)
def test_every_row_is_either_clean_or_quarantined(
    spark, warehouse, tangled_dir, validate, subject, table, key
):
    violations = validate(spark, tangled_dir, warehouse.folder)
    clean = warehouse.table(f"{subject}_clean").read()
    quarantined = warehouse.table(f"{subject}_quarantine").read()
    assert_rows_equal(
        clean.union(quarantined.drop("rules")),
        RawTables(spark, tangled_dir).read(table),
    )
    assert not clean.isEmpty() and clean.join(violations, key).isEmpty()
    failed_rules = quarantined.select(key, explode("rules").alias("rule")).distinct()
    assert sorted_tuples(failed_rules) == sorted_tuples(violations, key, "rule")


def test_upsert_is_independent_of_batching_and_arrival_order(
    spark, warehouse, tangled_dir
):
    raw = RawTables(spark, tangled_dir)
    table = warehouse.table("orders")
    reversed_batches = [
        raw.order_updates.filter(minute("updated_at") == n) for n in (3, 2, 1, 0)
    ]
    with stopped_before_commit("orders", version=2):
        merging.load_and_upsert(table, raw.orders, reversed_batches[0])
    for batch in [*reversed_batches, raw.order_updates]:
        merged = merging.load_and_upsert(table, raw.orders, batch)
    assert_matches_sql(merged, "orders_upsert", tangled_dir)


@pytest.mark.parametrize("fact", ["order_fact", "item_fact"])
def test_interrupted_refresh_recovers_and_applies_new_updates(
    spark, warehouse, tmp_path, fact
):
    tables = generate_messy_tables(seed=2)
    change_logs = {
        name: tables.pop(name) for name in ("pos_order_updates", "pos_detail_updates")
    }
    data_dir = write_tables(tmp_path, **tables)

    def append_and_refresh(batch_slice: slice):
        for name, updates in change_logs.items():
            append_raw_file(data_dir, name, updates[batch_slice])
        return getattr(upkeep, f"{fact}_refresh")(spark, data_dir, warehouse.folder)

    with stopped_before_commit("applied/1", version=1):
        append_and_refresh(slice(3, 12))
    assert_matches_sql(append_and_refresh(slice(12, None)), f"{fact}_refresh", data_dir)
    assert_matches_sql(append_and_refresh(slice(0, 3)), f"{fact}_refresh", data_dir)

    paths_before = warehouse.table(fact).paths()
    append_and_refresh(slice(0, 3))
    assert warehouse.table(fact).paths() == paths_before


def test_refresh_rewrites_only_affected_orders(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pos_orders=[
            order("holder"),
            order("giver"),
            order("other giver", order_date=datetime(2026, 1, 1)),
            order("bystander", order_date=datetime(2026, 2, 1)),
        ],
        pos_order_details=[
            make_bundle_line("duo", "holder", 90),
            make_modifier_line("voided", "giver", "duo", quantity=2),
            make_modifier_line("kept", "other giver", "duo", product_name="Tea"),
            make_product_line("own", "other giver"),
            make_product_line("alone", "bystander"),
        ],
        pos_detail_updates=[
            update(
                1,
                {"order_detail_id": "voided", "order_id": "bystander 2"},
                deleted=True,
            )
        ],
    )
    fact = upkeep.item_fact_refresh(spark, data_dir, warehouse.folder)
    bundle_items = fact.filter(col("bundleItemId").isNotNull())
    assert sorted_tuples(bundle_items, "refId", "globalProductName", "items_total") == [
        ("holder", "Tea", 90)
    ]
    *_, patch_path = warehouse.table("item_fact").paths()
    assert set(sorted_tuples(spark.read.parquet(patch_path), "refId")) == {("holder",)}

    bundle_mix = sales.bundle_mix(spark, data_dir, warehouse.folder)
    assert sorted_tuples(bundle_mix, "units", "revenue") == [(1, 90)]


def test_published_facts_retain_refreshes_until_source_changes(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        pos_orders=[order("a", 1)],
        pos_order_updates=[update(1, order("a", 2))],
    )
    job_args = (spark, data_dir, warehouse.folder)
    upkeep.order_fact_refresh(*job_args)
    upkeep.reconciliation_refresh(*job_args)
    versions = {name: warehouse.table(name).latest() for name in warehouse.published()}

    assert sorted_tuples(
        reporting.extract_reconciliation(*job_args), "Order_Total"
    ) == [(2,)]
    reporting.reporting_run(*job_args)
    assert sorted_tuples(reporting.order_fact(*job_args), "refId", "total") == [
        ("a", 2)
    ]
    assert {name: warehouse.table(name).latest() for name in versions} == versions

    append_raw_file(data_dir, "pos_orders", [order("b", 3)])
    assert sorted_tuples(reporting.order_fact(*job_args), "refId", "total") == [
        ("a", 1),
        ("b", 3),
    ]
    assert sorted_tuples(upkeep.order_fact_refresh(*job_args), "total") == [(2,), (3,)]


@pytest.mark.parametrize("ends", [(4,), (2, 4), (1, 3, 4)])
def test_state_changes_are_independent_of_batching(spark, warehouse, tmp_path, ends):
    order_ids = ("back", "twice")
    data_dir = write_tables(
        tmp_path,
        pos_orders=list(map(order, order_ids)),
        pos_order_details=[
            make_product_line(order_id, order_id) for order_id in order_ids
        ],
    )
    updates = [
        update(1, order("back", 130)),
        update(2, order("twice", status="cancelled")),
        update(3, order("back")),
        update(4, order("twice", 105)),
    ]
    for start, end in zip((0, *ends), ends):
        append_raw_file(data_dir, "pos_order_updates", updates[start:end])
        changes = upkeep.reconciliation_refresh(spark, data_dir, warehouse.folder)
    assert sorted_tuples(changes) == [("twice", "matched", "anomaly", 0, 5)]


def test_state_changes_survive_interruption_after_report_patch(
    spark, warehouse, tangled_dir
):
    with stopped_before_commit("applied/1", version=1):
        upkeep.reconciliation_refresh(spark, tangled_dir, warehouse.folder)
    changes = upkeep.reconciliation_refresh(spark, tangled_dir, warehouse.folder)
    assert_matches_sql(changes, "reconciliation_refresh", tangled_dir)


def test_resumed_backfill_rewrites_only_remaining_partitions(
    spark, warehouse, tmp_path
):
    def make_order(order_id, month, day, amount):
        return order(order_id, amount, order_date=datetime(2026, month, day))

    data_dir = write_tables(
        tmp_path,
        pos_orders=[
            make_order("closed", 2, 28, 1),
            make_order("early", 3, 1, 1),
            make_order("gone", 3, 30, 1),
        ],
        pos_order_updates=[
            update(1, make_order("closed", 2, 28, 2)),
            update(2, make_order("early", 3, 1, 2)),
            update(3, make_order("late", 3, 20, 2)),
            update(4, {"order_id": "gone"}, deleted=True),
        ],
    )
    table = warehouse.table("order_fact")

    def run():
        raw = RawTables(spark, data_dir)
        return backfill.backfill_order_fact(
            raw, warehouse, date(2026, 3, 1), days_per_commit=7
        )

    def snapshot_files():
        files = (
            Path(file.removeprefix("file://")) for file in table.read().inputFiles()
        )
        return {(file, file.stat().st_mtime_ns) for file in files}

    with stopped_before_commit("order_fact", version=3):
        run()
    assert sorted_tuples(table.read(), "refId", "total") == [
        ("closed", 1),
        ("early", 2),
        ("gone", 1),
    ]
    files_before = snapshot_files()

    for _ in range(2):
        assert sorted_tuples(run(), "refId", "total") == [
            ("closed", 1),
            ("early", 2),
            ("late", 2),
        ]
    assert [file.parent.name for file, _ in files_before - snapshot_files()] == [
        "localDate=2026-03-30"
    ]
    assert [file.parent.name for file, _ in snapshot_files() - files_before] == [
        "localDate=2026-03-20"
    ]
