"""DuckDB SQL reference implementations of the exact queries.

The statements favour readability over performance, and the tests compare Spark results against
them. Each ``.sql`` file is stored next to its query and contains one ``SELECT`` over the raw
tables. It may reference another file by name after ``FROM`` or ``JOIN``, or inline it with
``${name}`` to run it over substituted input tables.
"""

from __future__ import annotations

import re
from importlib.resources import files

from tillbook.sources.fact_schemas import ITEM_FACT, ORDER_FACT

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for group_dir in files(__package__).iterdir()
    if group_dir.is_dir()
    for file in group_dir.iterdir()
    if file.name.endswith(".sql")
}

# The fact SQL files select only populated columns; the published schema supplies the null ones.
_FACT_SCHEMAS = {"order_fact": ORDER_FACT, "item_fact": ITEM_FACT}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_cte(name, ctes)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if dependency not in ctes and has_statement(dependency):
            _add_cte(dependency, ctes)
    if name in _FACT_SCHEMAS:
        null_columns = (
            f'NULL::{data_type.removesuffix("_ntz")} AS "{column}"'
            for column, data_type in _FACT_SCHEMAS[name].items()
        )
        sql = f"SELECT {', '.join(null_columns)} WHERE false\nUNION ALL BY NAME\n{sql}"
    ctes[name] = re.sub(r"\$\{(\w+)\}", lambda match: build_statement(match[1]), sql)
