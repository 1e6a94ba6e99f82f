"""Hold every exact query against its statement in plain SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tillbook.plans import statements
from tillbook.plans.catalog import QUERY_MODULES, QUERIES
from tillbook.support.scratch import scratch_scope


@pytest.mark.parametrize("tables", ["sample", "tangled"])
@pytest.mark.parametrize(
    "group", QUERY_MODULES, ids=lambda group: group.__name__.rpartition(".")[2]
)
def test_queries_match_their_sql(
    spark, sample_dir, tangled_dir, subtests, group, tables
):
    data_dir = sample_dir("sf0.01") if tables == "sample" else tangled_dir

    def compare(name: str) -> None:
        with scratch_scope():
            assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    with ThreadPoolExecutor(max_workers=4) as pool:
        comparisons = {
            name: pool.submit(compare, name)
            for name, query in QUERIES.items()
            if query.__module__ == group.__name__ and statements.has_statement(name)
        }
    assert comparisons
    for name, comparison in comparisons.items():
        with subtests.test(name):
            comparison.result()
