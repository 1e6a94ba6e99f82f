"""Registry of all queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    accounts,
    audits,
    insights,
    item_steps,
    line_steps,
    live,
    order_steps,
    reporting,
    sales,
    upkeep,
)

QUERY_MODULES = (
    reporting,
    upkeep,
    live,
    order_steps,
    line_steps,
    item_steps,
    audits,
    sales,
    accounts,
    insights,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
