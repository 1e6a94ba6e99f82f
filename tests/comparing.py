"""Order-insensitive row comparisons with a floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.plans import statements
from tillbook.sources.raw import SCHEMAS


def run_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run a named statement in DuckDB, with the raw tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statements.build_statement(name)).to_arrow_table()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str | Path) -> None:
    assert_rows_equal(result, run_sql(name, data_dir))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: value
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = _to_arrow(result.select(*columns) if columns else result)
    rows = (tuple(row.values()) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]

    def sort_key(row: dict) -> list:
        # The offset moves round values off rounding boundaries, where float error could reorder rows.
        rounded = (
            None if row[name] is None else round(row[name] + 1.37e-5, 4)
            for name in float_columns
        )
        return [
            (value is not None, value)
            for value in (*(row[name] for name in exact_columns), *rounded)
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
