"""Cluster group members with an expensive pairwise matcher, without materializing all pairs.

The first pass compares each member only with its group's leader, which resolves large sets of
duplicates in linear time. In groups that still contain multiple clusters, the second pass compares
every member outside the largest cluster with all members. A pair is skipped only if it is already
connected, so no connectivity is lost.

The second pass runs in tiles of bounded weight to distribute very large groups across tasks. Each
tile emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, struct

from tillbook.llm.components import connected_components
from tillbook.llm.storage import stored
from tillbook.llm.workers import (
    SLICE_BYTES,
    Batches,
    map_batches,
    iter_slices,
    rebatch_by_key,
)
from tillbook.support.joins import attach, union_by_name

# Takes a tile's payloads and a count n; returns the match matrix of the first n against all.
PairMatcher = Callable[[pa.Array, int], np.ndarray]

_LINKS_SCHEMA = "node long, component long"


def link_within_groups(
    members_df: DataFrame,
    payloads_df: DataFrame,
    related: PairMatcher,
    also: DataFrame | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of within-group matches plus any edges in ``also``.

    ``members_df`` has columns group, node, leader (of the group) and weight (the node's payload
    size as a fraction of a block). Groups with a null leader skip the first pass. ``payloads_df``
    has columns node and payload.
    """
    followers_df = members_df.filter("node != leader")
    leader_edges_df = stored(
        _compare_with_leaders(followers_df, payloads_df, related), "first-links"
    )

    # Clusters must be connected but need not be maximal, so the minimum matched leader is their id.
    min_leaders_df = leader_edges_df.groupBy("node").agg(
        F.min("component").alias("part")
    )
    candidates_df = union_by_name(
        attach(followers_df, min_leaders_df, "node", hot={}),
        members_df.filter("leader IS NULL"),
    )
    clusters_df = candidates_df.withColumn("part", coalesce("part", "node"))
    edges_df = leader_edges_df.union(_compare_parts(clusters_df, payloads_df, related))
    return connected_components(edges_df if also is None else edges_df.union(also))


def _compare_with_leaders(
    followers_df: DataFrame, payloads_df: DataFrame, related: PairMatcher
) -> DataFrame:
    """Return an edge from each follower to each of its group leaders that it matches.

    The leader's payload is joined last to avoid shuffling its copies. Nothing downstream depends on
    that join's partitioning, so adaptive query execution can split skewed leader keys.
    """
    pairs_df = attach(
        followers_df.select("node", "leader").distinct(),
        payloads_df,
        "node",
        how="inner",
    )
    leader_payloads_df = payloads_df.selectExpr(
        "node AS leader", "payload AS leader_payload"
    )
    joined_df = attach(pairs_df, leader_payloads_df, "leader", how="inner")
    return map_batches(joined_df, partial(_link_to_leaders, related), _LINKS_SCHEMA)


def _link_to_leaders(related: PairMatcher, batches: Batches) -> Batches:
    for batch in batches:
        for rows in (
            batch[row_slice] for row_slice in iter_slices(batch["payload"], SLICE_BYTES)
        ):
            leaders, payloads = rows["leader_payload"], rows["payload"]
            boundaries = (
                pc.indices_nonzero(pc.not_equal(leaders[1:], leaders[:-1])).to_numpy()
                + 1
            )
            match_matrices = [
                related(
                    pa.concat_arrays([leaders[start : start + 1], payloads[start:end]]),
                    1,
                )
                for start, end in pairwise([0, *boundaries.tolist(), len(rows)])
            ]
            edges = pa.record_batch({"node": rows["node"], "component": rows["leader"]})
            yield edges.filter(
                np.concatenate([matrix[0, 1:] for matrix in match_matrices])
            )


def _compare_parts(
    members_df: DataFrame, payloads_df: DataFrame, related: PairMatcher
) -> DataFrame:
    """Find edges by comparing members outside each group's largest cluster with all its members.

    Members of the largest cluster (``part``) by weight are hashed into the group's main blocks, and
    the rest into probe blocks, which are numbered first. A tile is a pair of blocks that includes
    at least one probe block.
    """
    block_counts_df = (
        members_df.groupBy("group", "part")
        .agg(F.sum(col("weight").cast("decimal(18, 9)")).alias("weight"))
        .groupBy("group")
        .agg(
            F.max(struct("weight", "part")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .filter("total > main.weight")
        .selectExpr(
            "group",
            "main.part AS main_part",
            "bigint(ceil(total - main.weight)) AS n_probing",
            "bigint(ceil(main.weight)) AS n_main",
        )
    )
    blocks_df = attach(members_df, block_counts_df, "group", how="inner").selectExpr(
        "group",
        "node",
        "part != main_part AS probing",
        "if(probing, pmod(hash(node), n_probing), n_probing + pmod(hash(node), n_main)) AS block",
        "if(probing, n_probing + n_main, n_probing) AS n_partners",
    )
    partner_block = expr("explode(array_remove(sequence(0, n_partners - 1), block))")
    tiles_df = blocks_df.withColumn("partner", partner_block).selectExpr(
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
        "probing",
        "node",
    )
    joined_df = attach(tiles_df, payloads_df, "node", how="inner")
    sorted_df = joined_df.repartition("tile").sortWithinPartitions(
        "tile", desc("probing")
    )
    return map_batches(sorted_df, partial(_link_tiles, related), _LINKS_SCHEMA)


def _link_tiles(related: PairMatcher, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        nodes = batch["node"].to_numpy()
        is_probe = batch["probing"].to_numpy(zero_copy_only=False)
        payloads = batch["payload"]
        roots = nodes.copy()
        boundaries = np.flatnonzero(tiles[1:] != tiles[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(tiles)]):
            if n_probes := np.count_nonzero(is_probe[start:end]):
                _propagate_min_labels(
                    roots[start:end], related(payloads[start:end], n_probes)
                )
        is_child = roots != nodes
        yield pa.record_batch({"node": nodes[is_child], "component": roots[is_child]})


def _propagate_min_labels(labels: np.ndarray, adjacency: np.ndarray) -> None:
    """Replace each label, in place, with the minimum label in its connected component."""
    np.fill_diagonal(adjacency, True)
    for row in adjacency[np.count_nonzero(adjacency, axis=1) > 1]:
        neighbour_labels = labels[row]
        min_label = neighbour_labels.min()
        if min_label != neighbour_labels.max():
            labels[np.isin(labels, neighbour_labels)] = min_label
