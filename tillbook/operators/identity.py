"""Identity resolution: group the customer accounts that belong to the same person.

Accounts that share a phone number or an email are linked, and a person is a connected component
of that graph. Components are found with the alternating large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
and the number of iterations grows only logarithmically with the length of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from tillbook.support.joins import attach, union_by_name
from tillbook.support.scratch import materialize


def resolve_identities(orders: DataFrame) -> DataFrame:
    """Return each account with ``person_id`` (its cluster's smallest id) and the cluster size."""
    profiles = materialize(
        orders.filter(col("customer_id").isNotNull())
        .select("customer_id", "customer_phone_number", "customer_email")
        .distinct(),
        "account-profiles",
    )
    members = connected_components(_build_account_edges(profiles)).toDF(
        "customer_id", "person_id"
    )
    cluster_sizes = members.groupBy("person_id").agg(
        (count("*") + 1).alias("account_count")
    )
    accounts = (
        profiles.select("customer_id").distinct().join(members, "customer_id", "left")
    )
    resolved_accounts = accounts.withColumn(
        "person_id", coalesce("person_id", "customer_id")
    )
    return attach(resolved_accounts, cluster_sizes, "person_id").fillna(
        {"account_count": 1}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges with ``high`` > ``low``.

    The smallest node of each component has no row of its own.
    """
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _build_account_edges(profiles: DataFrame) -> DataFrame:
    """Link each account to the smallest id with the same contact, for O(n) edges, not O(n^2)."""
    contacts = profiles.select(
        "customer_id", explode(_normalized_contacts()).alias("contact")
    )
    min_ids = contacts.groupBy("contact").agg(F.min("customer_id").alias("low"))
    edges = attach(contacts, min_ids, "contact").select(
        col("customer_id").alias("high"), "low"
    )
    return edges.filter(col("high") != col("low"))


def _normalized_contacts() -> Column:
    """Return the normalized phone and email, excluding placeholders. The two can't collide."""
    phone = regexp_replace("customer_phone_number", "[^0-9]", "")
    email = trim(lower("customer_email"))
    return array_compact(
        array(when(phone.rlike("[1-9]"), phone), when(email.contains("@"), email))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return attach(edges, min_neighbours, "low").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    source_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        attach(edges, min_neighbours, "high")
        .select(source_node, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    endpoints = union_by_name(
        edges.select(col("high").alias("node"), lit(True).alias("points")),
        edges.select(col("low").alias("node"), lit(False).alias("points")),
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.max("points") & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()
