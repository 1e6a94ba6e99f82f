"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, which supports map-side aggregation, and a join that adaptive query
execution can split on skew. A node's neighbours are never collected into a single task, and the
edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tillbook.llm.storage import stored
from tillbook.support.joins import attach


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the minimum reachable node.

    The minimum node of each component is omitted. Edge direction, duplicates, self-loops and edges
    with a null endpoint are ignored. Iterates until every component is a star, regardless of its
    diameter.
    """
    valid_df = edges_df.toDF("one", "other").filter("one != other")
    oriented_df = valid_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    parents_df = stored(oriented_df.distinct(), "links")
    while not _is_star_forest(parents_df):
        parents_df = stored(_large_star(_small_star(parents_df)).distinct(), "links")
    return parents_df.withColumnRenamed("parent", "component")


def assign_component(
    df: DataFrame, components_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``, defaulting to the node itself."""
    joined_df = attach(df, components_df.toDF(node_col, "_component"), node_col)
    return joined_df.withColumn(output_col, coalesce("_component", node_col)).drop(
        "_component"
    )


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined_df = attach(edges_df, _min_parents(edges_df), "node", how="inner")
    return joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    return assign_component(edges_df, _min_parents(edges_df), "parent", "parent")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return not nodes_df.filter("unsettled").count()
