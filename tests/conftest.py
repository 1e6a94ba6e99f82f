"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rows import write_tables
from tests.tangled import generate_messy_tables
from tillbook.plans.catalog import QUERIES
from tillbook.sources.warehouse import Warehouse
from tillbook.support.scratch import scratch_scope
from tillbook.support.session import session_builder

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("tillbook tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a zone with daylight saving to verify that results ignore the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope():
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function mapping a scale factor, such as "sf0.01", to its sample data directory."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / scale)


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a function that runs a query on the given tables and sorts its rows, nulls first."""

    def run_query(
        query: str, orders: list[dict], lines=(), master=(), **extra_tables: list[dict]
    ):
        tables = {
            "pos_orders": orders,
            "pos_order_details": lines,
            "product_master": master,
        }
        result_df = QUERIES[query](
            spark, write_tables(tmp_path, **tables, **extra_tables)
        )
        rows = map(tuple, result_df.collect())
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
