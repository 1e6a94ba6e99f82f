"""Tests for connected components against a reference that merges sets edge by edge."""

from __future__ import annotations

from random import Random

from tests.comparing import sorted_tuples
from tests.llm.corpus import create_df
from tillbook.llm.components import connected_components


def reference_components(edges) -> dict:
    components: dict = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_path_star_and_random_graphs_match_reference(spark):
    rng = Random(1)
    path = rng.sample(range(100), 100)
    edges = list(zip(path, path[1:]))
    edges += [(900, leaf) for leaf in range(600, 1000)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    result_df = connected_components(
        create_df(spark, [*edges, *edges, (None, 5)], "a long, b long")
    )
    expected = {
        (node, root)
        for node, root in reference_components(edges).items()
        if node != root
    }
    assert sorted_tuples(result_df) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert connected_components(create_df(spark, [], "a string, b string")).isEmpty()
