"""Tests that writes to published tables are atomic and never modify existing data files."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, raise_error, struct

from tests.comparing import sorted_tuples
from tillbook.sources.exports import Export
from tillbook.sources.tables import TableLayout, Table
from tillbook.support.files import Folder
from tillbook.support.parallel import run_in_parallel
from tillbook.support.scratch import materialize, scratch_scope


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "a table"),
        TableLayout(("name",), "day", partition_by="day"),
    )


@pytest.fixture
def rows(spark):
    def make_df(*values):
        literal_rows = [[lit(value).cast("int") for value in row] for row in values]
        array = F.array(*(struct(*row) for row in literal_rows))
        schema = "array<struct<day: int, name: int, amount: int>>"
        return spark.range(1, numPartitions=1).select(inline(array.cast(schema)))

    return make_df


def test_read_preserves_column_order_even_when_empty(table, rows):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(rows((1, 7, 10), (None, 8, 20)))
    assert sorted_tuples(table.read()) == [(None, 8, 20), (1, 7, 10)]
    table.publish(rows())
    assert table.read().columns == ["day", "name", "amount"]
    assert table.read().isEmpty()


def test_failed_write_preserves_last_committed_version(table, rows):
    table.publish(rows((1, 7, 10)), label="good")
    failing_df = rows((1, 7, 0)).withColumn(
        "amount", raise_error("disk full").cast("int")
    )
    for write in (table.publish, table.upsert):
        with pytest.raises(PySparkException):
            write(failing_df, label="bad")
    assert table.latest().label == "good"
    assert sorted_tuples(table.read()) == [(1, 7, 10)]


def test_reads_have_snapshot_isolation(table, rows):
    table.publish(rows((1, 7, 10)))
    snapshot_df = table.read()
    table.publish(rows((2, 8, 20)))
    assert sorted_tuples(snapshot_df) == [(1, 7, 10)]


def test_append_rejects_schema_mismatch(table, rows):
    table.publish(rows((1, 7, 10)))
    with pytest.raises(ValueError, match="holds"):
        table.append(rows((1, 7, 10)).drop("amount"))


def test_random_write_sequence_matches_in_memory_model(spark, table, rows):
    rng = Random(5)
    expected = [
        (day, name, 0) for day in (None, 1, 2) for name in (None, 1, 2, 3, 4, 5)
    ]
    table.publish(rows(*expected))
    for step in range(1, 16):
        day, name = rng.choice([None, 1, 2]), rng.choice([None, 1, 2, 3, 4])
        new_row = (day, name, step)
        if step in (2, 3, 4, 15):
            new_row = (2, name, step)
            table.replace_where("day >= 2", rows(new_row, (1, 9, 9)))
            expected = [row for row in expected if row[0] != 2]
        elif step % 3 == 0:
            table.append(rows(new_row))
        elif step % 3 == 1:
            table.upsert(rows(new_row))
            expected = [row for row in expected if row[1] != name]
        else:
            table.replace_keys(rows((0, step % 5, 0)).select("name"), rows(new_row))
            expected = [row for row in expected if row[1] != step % 5]
        expected.append(new_row)
        assert sorted_tuples(table.read()) == sorted_tuples(rows(*expected))
    plan = (
        table.read().filter("day = 2")._jdf.queryExecution().executedPlan().toString()
    )
    assert re.search(r"PartitionFilters: .*day#\d+ = 2", plan)
    assert not re.search("Join|Exchange|Union", plan)

    edition = table.latest().edition
    table.compact()
    (compacted_dir,) = table.paths()
    assert sorted_tuples(
        spark.read.parquet(compacted_dir), "day", "name", "amount"
    ) == sorted_tuples(rows(*expected))
    assert table.latest().edition == edition
    assert compacted_dir not in table.unused_folders()
    assert (
        len(table.unused_folders()) == len(list(Path(table.path, "data").iterdir())) - 1
    )


def test_upsert_rewrites_only_files_with_matching_keys(table, rows):
    table.publish(rows((1, 7, 10), (2, 8, 20), (2, 9, 30)))
    files_before = set(table.read().inputFiles())
    table.upsert(rows((3, 8, 21)))
    assert sorted_tuples(table.read()) == [(1, 7, 10), (2, 9, 30), (3, 8, 21)]
    (unchanged_file,) = files_before.intersection(table.read().inputFiles())
    assert "/day=1/" in unchanged_file


def test_export_is_atomic_and_never_overwrites_unrelated_directory(
    spark, tmp_path, rows
):
    export = Export(spark, str(tmp_path), "extract")
    export.publish(rows((1, 7, 10)))
    with pytest.raises(PySparkException):
        export.publish(
            rows((1, 7, 0)).withColumn("amount", raise_error("disk full").cast("int"))
        )
    assert sorted_tuples(export.read()) == [(1, 7, 10)]
    with pytest.raises(FileExistsError):
        Export(spark, str(tmp_path.parent), tmp_path.name).publish(rows())


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_published_tables_can_be_queried_by_name(spark, warehouse, rows):
    warehouse.publish("feed_orders", rows((1, 7, 10)))
    warehouse.register_views()
    assert sorted_tuples(spark.sql("SELECT amount FROM feed_orders")) == [(10,)]


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark, rows):
    def get_scratch_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parents[1]

    outer_dir = get_scratch_dir(materialize(rows((1, 7, 10)), "outside"))
    with scratch_scope():
        (materialized_df,) = run_in_parallel(
            spark, lambda: materialize(rows((1, 7, 10)), "inside")
        )
        inner_dir = get_scratch_dir(materialized_df)
        assert inner_dir.parent == outer_dir.parent
    assert outer_dir.exists() and not inner_dir.exists()
