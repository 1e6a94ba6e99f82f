"""Tests for within-group linking: the resulting links and the number of pairwise comparisons."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import sorted_tuples
from tests.llm.corpus import create_df
from tillbook.llm.linking import link_within_groups

MEMBERS_SCHEMA = "group long, node long, leader long, weight double"
PAYLOADS_SCHEMA = "node long, payload binary"


def link_neighbours(spark, node_values, leader):
    """Link the nodes of one group whose values differ by at most 1, in blocks of ten nodes."""
    comparison_counter = spark.sparkContext.accumulator(0)

    def are_neighbours(payloads, n_probes):
        comparison_counter.add(n_probes * (len(payloads) - 1))
        numbers = np.array([int(payload) for payload in payloads.to_pylist()])
        return abs(numbers[:n_probes, None] - numbers) <= 1

    members_df = create_df(
        spark, [(0, node, leader, 0.1) for node in dict(node_values)], MEMBERS_SCHEMA
    )
    payloads_df = create_df(
        spark, [(node, b"%d" % value) for node, value in node_values], PAYLOADS_SCHEMA
    )
    return (
        sorted_tuples(link_within_groups(members_df, payloads_df, are_neighbours)),
        comparison_counter.value,
    )


@pytest.mark.parametrize("leader", [0, 299])
def test_duplicates_need_one_comparison_each_regardless_of_leader(spark, leader):
    links, n_comparisons = link_neighbours(
        spark, [(node, 7) for node in range(300)], leader
    )
    assert links == [(node, 0) for node in range(1, 300)]
    assert n_comparisons == 299


def test_finds_links_between_non_leaders_and_via_second_leader_payload(spark):
    node_values = [
        (9, 10),
        (9, 50),
        (1, 11),
        (2, 12),
        (3, 51),
        (4, 30),
        (5, 31),
        (6, 70),
    ]
    links, _ = link_neighbours(spark, node_values, leader=9)
    assert links == [(2, 1), (3, 1), (5, 4), (9, 1)]
