"""Command-line interface for listing and running queries and maintaining published tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from tillbook.plans.catalog import QUERIES
from tillbook.sources.exports import Export
from tillbook.sources.raw import SCHEMAS, RawTables, SchemaError
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import TABLES, Warehouse
from tillbook.support.scratch import scratch_scope
from tillbook.support.session import session_builder

# Options that only some queries accept.
_PARAMETERS = ("start", "cutoff", "payment_method")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Point-of-sale reporting."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe all queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run", help="run a query and show its first rows"
    )
    run_parser.set_defaults(command=_run_query)
    run_parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    run_parser.add_argument("--input", required=True, help="folder of the raw tables")
    run_parser.add_argument(
        "--output", required=True, help="folder of the published tables"
    )
    run_parser.add_argument(
        "--start", type=date.fromisoformat, help="first day to export or rebuild"
    )
    run_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day not to train on"
    )
    run_parser.add_argument("--payment-method", help="text that a drill-down looks for")
    run_parser.add_argument(
        "--save", action="store_true", help="store the result under OUTPUT/results"
    )

    check_parser = subparsers.add_parser(
        "check", help="compare the raw tables with their declared schemas"
    )
    check_parser.set_defaults(command=_check_schemas)
    check_parser.add_argument("--input", required=True, help="folder of the raw tables")

    tables_parser = subparsers.add_parser(
        "tables", help="show where each published table's rows are"
    )
    tables_parser.set_defaults(command=_tables)
    tables_parser.add_argument(
        "--output", required=True, help="folder of the published tables"
    )

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a published table as one folder"
    )
    compact_parser.set_defaults(command=_compact_table)
    compact_parser.add_argument("table", choices=TABLES, metavar="TABLE")
    compact_parser.add_argument(
        "--output", required=True, help="folder of the published tables"
    )
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.query]
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name in _PARAMETERS
        if (value := getattr(options, name)) is not None
    }
    if unsupported := [name for name in kwargs if name not in query_params]:
        raise SystemExit(f"{options.query} takes no {' and no '.join(unsupported)}")
    if "output_dir" in query_params:
        kwargs["output_dir"] = options.output

    spark = session_builder(f"tillbook {options.query}").getOrCreate()
    with scratch_scope():
        result_df = query(spark, options.input, **kwargs)
        if options.save:
            export = Export(spark, f"{options.output}/results", options.query)
            result_df = export.publish(result_df)
            print("saved to", export.path)
        result_df.show(truncate=40)


def _check_schemas(options: argparse.Namespace) -> None:
    raw = RawTables(session_builder("tillbook check").getOrCreate(), options.input)
    try:
        raw.check_schemas(*SCHEMAS)
    except SchemaError as error:
        raise SystemExit(str(error)) from error
    print("all raw tables have their declared columns")


def _tables(options: argparse.Namespace) -> None:
    warehouse = Warehouse(
        session_builder("tillbook tables").getOrCreate(), options.output
    )
    for name in warehouse.published():
        _describe(name, warehouse.dataset(name))


def _compact_table(options: argparse.Namespace) -> None:
    warehouse = Warehouse(
        session_builder("tillbook compact").getOrCreate(), options.output
    )
    table = warehouse.table(options.table)
    table.compact()
    _describe(options.table, table)


def _describe(name: str, dataset: Table | Export) -> None:
    for status, paths in (
        ("current", dataset.paths()),
        ("unused", dataset.unused_folders()),
    ):
        for path in paths:
            print(name, status, path)
