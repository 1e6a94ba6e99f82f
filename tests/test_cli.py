"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.comparing import sorted_tuples
from tests.rows import order, write_tables
from tillbook import cli
from tillbook.plans.catalog import QUERIES


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_run_accepts_parameters_and_persists_output(spark, warehouse, tmp_path, capsys):
    orders = [order("old", order_date=datetime(2025, 1, 1)), order("new")]
    io_args = [
        "--input",
        write_tables(tmp_path, pos_orders=orders),
        "--output",
        warehouse.folder,
    ]
    extract_path = f"{warehouse.folder}/extract_orders"

    cli.main(["run", "extract_orders", *io_args, "--start", "2025-01-01"])
    assert sorted_tuples(spark.read.parquet(extract_path), "order_id") == [
        ("new",),
        ("old",),
    ]
    cli.main(["run", "extract_orders", *io_args])
    assert sorted_tuples(spark.read.parquet(extract_path), "order_id") == [("new",)]

    capsys.readouterr()
    cli.main(["run", "order_money", *io_args, "--save"])
    saved_path = capsys.readouterr().out.splitlines()[0].removeprefix("saved to ")
    assert spark.read.parquet(saved_path).count() == 2

    cli.main(["tables", "--output", warehouse.folder])
    stdout = capsys.readouterr().out
    assert f"extract_orders current {extract_path}" in stdout
    assert stdout.count("extract_orders unused") == 1

    cli.main(["run", "order_fact", *io_args])
    cli.main(["compact", "order_fact", "--output", warehouse.folder])
    assert capsys.readouterr().out.count("order_fact unused") == 1


def test_run_rejects_unsupported_query_parameter():
    with pytest.raises(SystemExit, match="takes no start"):
        cli.main(
            [
                "run",
                "order_money",
                "--input",
                "a",
                "--output",
                "b",
                "--start",
                "2026-01-01",
            ]
        )


def test_check_requires_all_input_tables(spark, tmp_path):
    with pytest.raises(SystemExit, match="pos_order_feed cannot be read"):
        cli.main(["check", "--input", str(tmp_path)])
    cli.main(["check", "--input", write_tables(tmp_path)])
