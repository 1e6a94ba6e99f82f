"""Tests for how often jobs shuffle wide rows, measured with a large incompressible column."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from random import Random

import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.comparing import assert_matches_sql, sorted_tuples
from tests.recording import recorded
from tests.rows import append_raw_file, order, make_product_line, write_tables
from tillbook.plans.catalog import QUERIES
from tillbook.sources.tables import TableLayout, Table
from tillbook.support import joins, skew

IDS = [str(n) for n in range(200)]
LARGE_TEXT_CHARS = 20_000


def generate_large_text(seed: str) -> str:
    # The random text is synthetic test data.
    return Random(seed).randbytes(LARGE_TEXT_CHARS // 2).hex()


@pytest.fixture
def shuffling(spark, settings, tmp_path):
    """Assert that a block shuffles one large string per ID at most ``times`` times."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "32k"})

    @contextmanager
    def assert_shuffled_at_most(times: int):
        with recorded(spark, tmp_path) as metrics:
            yield
        assert metrics.shuffled_bytes() / (len(IDS) * LARGE_TEXT_CHARS) < times + 0.5

    return assert_shuffled_at_most


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_bloom_joins_are_exact_even_when_filter_is_saturated(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(400).selectExpr("nullif(id % 200, 0) AS key")
    keys_df = spark.range(100).selectExpr("nullif(id, 0) AS key")
    assert sorted_tuples(joins.bloom_semi_join(df, keys_df)) == sorted_tuples(
        df.filter("key < 100")
    )
    unmatched_df = joins.bloom_anti_join(df, keys_df, nulls_match=True)
    assert sorted_tuples(unmatched_df) == sorted_tuples(df.filter("key >= 100"))


def test_replace_keys_preserves_other_rows_and_sort_order_for_any_partition_value(
    spark, tmp_path
):
    table = Table(
        spark,
        str(tmp_path / "a table"),
        TableLayout(("id",), None, "month", sort_by="day"),
    )
    month_expr = "array('2026-03', 'a b:c%', NULL)[id % 3] AS month"
    initial_df = spark.range(30, numPartitions=1).selectExpr(
        "id", month_expr, "-id AS day"
    )
    table.publish(initial_df)
    table.replace_keys(spark.range(6), initial_df.filter("id = 0"))
    assert sorted_tuples(table.read()) == sorted_tuples(
        initial_df.filter("id = 0 OR id >= 6")
    )
    for file in tmp_path.rglob("*.parquet"):
        days = pq.ParquetFile(file).read()["day"].to_pylist()
        assert days == sorted(days)


def test_micro_batch_shuffles_new_orders_once_and_no_existing_orders(
    spark, warehouse, tmp_path, shuffling
):
    def ingest_batch(order_ids, *late_lines):
        append_raw_file(
            tmp_path,
            "pos_orders",
            [order(key, customer_email=generate_large_text(key)) for key in order_ids],
        )
        append_raw_file(
            tmp_path,
            "pos_order_details",
            [*(make_product_line(key, key) for key in order_ids), *late_lines],
        )
        return QUERIES["stream_item_fact"](spark, str(tmp_path), warehouse.folder)

    append_raw_file(tmp_path, "product_master", [])
    ingest_batch(IDS)
    with shuffling(times=1):
        fact_df = ingest_batch(
            [f"new {key}" for key in IDS], make_product_line("late", "0")
        )
    assert_matches_sql(fact_df, "stream_item_fact", write_tables(tmp_path))


def test_single_file_is_split_into_micro_batches_without_shuffle(
    spark, warehouse, tmp_path, shuffling
):
    lines = [
        make_product_line(key, key, 60, product_generic_name=generate_large_text(key))
        for key in IDS
    ]
    tables = {"pos_orders": list(map(order, IDS)), "pos_order_details": lines}
    source_dir = write_tables(tmp_path / "folders", **tables)
    for name in (*tables, "product_master"):
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    with shuffling(times=0):
        anomalies_df = QUERIES["stream_reconciliation"](
            spark, str(tmp_path), warehouse.folder
        )
    assert warehouse.table("live_anomalies").latest().version == 3
    assert_matches_sql(anomalies_df, "stream_reconciliation", source_dir)


def test_valid_lines_are_counted_once_and_never_joined(answer, shuffling):
    lines = [make_product_line(generate_large_text(key), key) for key in IDS]
    lines += [
        rows.make_modifier_line(key, key, generate_large_text(key)) for key in IDS
    ]
    lines += [
        rows.make_modifier_line("loose", "0", "gone", 5),
        make_product_line("lost", "gone"),
    ]
    with shuffling(times=1):
        dropped = answer("dropped_lines", list(map(order, IDS)), lines)
    assert dropped == [
        ("0", "loose", "COF0001", "no_parent", 5),
        ("gone", "lost", "COF0001", "no_order", 100),
    ]


def test_duplicate_lines_are_detected_without_reshuffling_all_ids(answer, shuffling):
    lines = [
        make_product_line(generate_large_text(key), key, product_id="cup")
        for key in (*IDS, "7")
    ]
    # One shuffle to build the items and one to find orphaned modifiers.
    with shuffling(times=2):
        causes = answer("recon_anomaly_causes", list(map(order, IDS)), lines)
    assert causes == [("7", True, *[False] * 9)]


def test_refresh_shuffles_only_replaced_rows(spark, warehouse, tmp_path, shuffling):
    orders = [order(key, customer_email=generate_large_text(key)) for key in IDS]
    lines = [
        make_product_line(generate_large_text(f"line {key}"), key, product_id="cup")
        for key in IDS
    ]
    updates = [rows.update(1, make_product_line("added", "0"))]
    data_dir = write_tables(
        tmp_path, pos_orders=orders, pos_order_details=lines, pos_detail_updates=updates
    )
    # The initial load shuffles the orders once and the lines once.
    with shuffling(times=2):
        fact_df = QUERIES["item_fact_refresh"](spark, data_dir, warehouse.folder)
    assert_matches_sql(fact_df, "item_fact_refresh", data_dir)


def test_extract_does_not_shuffle_lines_of_earlier_orders(answer, settings, shuffling):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orders = [order(key, order_date=rows.NOON.replace(year=2025)) for key in IDS[1:]]
    lines = [
        make_product_line(key, key, product_name=generate_large_text(key))
        for key in IDS
    ]
    with shuffling(times=0):
        extract = answer(
            "extract_order_details", [*orders, order("0"), order("0")], lines
        )
    assert [line[:2] for line in extract] == [("0", "0")] * 2


def test_validation_does_not_shuffle_clean_rows(
    spark, settings, warehouse, tmp_path, shuffling
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = [
        rows.make_modifier_line(
            key, "a", "cup", product_modifier_id=generate_large_text(key)
        )
        for key in IDS
    ]
    lines += [
        make_product_line("cup", "a"),
        rows.make_modifier_line("stray", "b", "cup"),
    ]
    data_dir = write_tables(tmp_path, pos_orders=[order("a")], pos_order_details=lines)
    with shuffling(times=0):
        violations_df = QUERIES["validate_order_details"](
            spark, data_dir, warehouse.folder
        )
    assert sorted_tuples(violations_df) == [
        ("stray", "no_order", 1),
        ("stray", "parent_in_other_order", 1),
    ]
    assert warehouse.table("order_details_clean").read().count() == len(lines) - 1
    assert warehouse.table("order_details_quarantine").read().count() == 1


def test_item_fact_is_published_without_second_shuffle(
    spark, warehouse, tmp_path, shuffling
):
    orders = [order(key, customer_email=generate_large_text(key)) for key in IDS]
    lines = [make_product_line(key, key) for key in IDS]
    data_dir = write_tables(tmp_path, pos_orders=orders, pos_order_details=lines)
    # Orders are shuffled once for the item join, and for the order fact once by ID and once by day.
    with shuffling(times=3):
        report_df = QUERIES["reconciliation_report"](spark, data_dir, warehouse.folder)
    assert_matches_sql(report_df, "reconciliation_report", data_dir)


def test_new_report_extract_shuffles_products_twice(
    spark, warehouse, tmp_path, shuffling
):
    lines = [
        make_product_line(key, key, product_id=generate_large_text(key)) for key in IDS
    ]
    data_dir = write_tables(
        tmp_path, pos_orders=list(map(order, IDS)), pos_order_details=lines
    )
    with shuffling(times=2):
        extract_df = QUERIES["extract_reconciliation"](
            spark, data_dir, warehouse.folder
        )
    assert_matches_sql(extract_df, "extract_reconciliation", data_dir)


def test_new_report_extract_shuffles_orders_twice(
    spark, warehouse, tmp_path, shuffling
):
    overrides = {"order_details": '[{"product_type": "Food"}, {}]'}
    orders = [
        order(key, customer_email=generate_large_text(key), **overrides) for key in IDS
    ]
    orders += [
        order("7", order_date=rows.NOON.replace(year=2025), **overrides),
        order("8"),
    ]
    orders += [order(None, order_date=None, **overrides)] * 2
    lines = [make_product_line(key, key) for key in IDS]
    data_dir = write_tables(tmp_path, pos_orders=orders, pos_order_details=lines)
    # One shuffle for the item join and one to partition by day.
    with shuffling(times=2):
        extract_df = QUERIES["extract_reconciliation"](
            spark, data_dir, warehouse.folder
        )
    assert_matches_sql(extract_df, "extract_reconciliation", data_dir)
    fact_df = warehouse.table("order_fact").read()
    expected_df = QUERIES["order_fact"](spark, data_dir)
    assert (
        sorted_tuples(fact_df.filter("refId = '7'"), "items_qty", "food_qty")
        == [(4, 2)] * 2
    )
    assert Counter(fact_df.collect()) == Counter(expected_df.collect())


def test_task_count_scales_with_items_without_extra_shuffles(
    spark, settings, monkeypatch, warehouse, tmp_path, shuffling
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 40)
    settings({"spark.sql.shuffle.partitions": "2"})
    orders = [order(key, customer_email=generate_large_text(key)) for key in IDS]
    lines = [
        make_product_line(key, key, product_id=generate_large_text(f"line {key}"))
        for key in IDS
    ]
    lines += [
        rows.make_modifier_line(f"{n} on {key}", key, key, 5)
        for key in IDS
        for n in range(4)
    ]
    data_dir = write_tables(tmp_path, pos_orders=orders, pos_order_details=lines)
    # Orders are shuffled once and products twice.
    with shuffling(times=3):
        fact_df = QUERIES["item_fact"](spark, data_dir, warehouse.folder)
    # All items fall in one month partition, so each file contains every row its task sorted.
    files = (tmp_path / "warehouse" / "item_fact").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= skew.ROWS_PER_TASK
    assert_matches_sql(fact_df, "item_fact", data_dir)


def test_extract_is_unchanged_by_task_count_and_hot_key_splitting(
    spark, monkeypatch, warehouse, tangled_dir
):
    monkeypatch.setattr(skew, "tasks_for", lambda spark, n_rows: 5)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "HOT_KEYS_PER_PARTITION", 1000)
    extract_df = QUERIES["extract_reconciliation"](spark, tangled_dir, warehouse.folder)
    assert_matches_sql(extract_df, "extract_reconciliation", tangled_dir)
    for table_name in ("order_fact", "item_fact"):
        assert_matches_sql(warehouse.table(table_name).read(), table_name, tangled_dir)
