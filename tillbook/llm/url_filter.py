"""URL filtering that propagates blocks to all aliases of a page, using only Spark built-ins.

Redirects and canonical links group addresses into connected components, each representing one
page. Blocking one address blocks the others, so a mirror or short link cannot bypass a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillbook.llm import urls
from tillbook.llm.components import connected_components, assign_component
from tillbook.llm.storage import stored
from tillbook.support.joins import attach

ALLOW, BLOCK = "allow", "block"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, host, path) rules. Read large lists from storage."""
    rows = array(*(array(*map(lit, rule)) for rule in rules)).cast(
        "array<array<string>>"
    )
    rules_df = spark.range(1, numPartitions=1).select(explode(rows).alias("rule"))
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages`` (page_id, url, html).

    A page that matches a rule gets that rule's verdict. Any other page is blocked if one of its
    aliases is blocked by a rule and none is allowed by a rule. Aliases come from canonical links,
    meta refresh redirects, ``urls.canonicalize_address`` and a crawler's ``redirects``
    (url, target); they need not appear in ``pages``.

    Returns page_id, host, path, rule, verdict, ``alias_group`` (the smallest address among the
    aliases) and ``inherited_rule`` (the alias's rule that determined the verdict, if any). A URL
    that is null or has no ``://`` has an empty host and path, no aliases, and is allowed. Null html
    declares no aliases. Duplicate rows are preserved, ids may be null, and other columns are
    ignored.
    """
    address = col("address")
    normalized_df = pages.select(
        "page_id", "html", urls.normalize_url(col("url")).alias("address")
    )
    declared_aliases = urls.extract_declared_aliases(address, col("html"))
    aliases = array_append(declared_aliases, urls.canonicalize_address(address))
    page_aliases = stored(
        normalized_df.select("page_id", "address", aliases.alias("aliases")),
        "addresses",
    )

    edges = page_aliases.filter(address.isNotNull()).select(
        "address", explode("aliases").alias("alias")
    )
    if redirects is not None:
        endpoints = (urls.normalize_url(col(name)) for name in ("url", "target"))
        edges = edges.union(redirects.select(*endpoints))
    components = connected_components(edges)

    all_addresses = edges.select(explode(array("address", "alias")).alias("address"))
    rule_matches = stored(match_rules(all_addresses, rules), "ruled-addresses")
    # "allow" sorts before "block", which gives it precedence.
    group_verdicts = (
        assign_component(rule_matches, components, "address", "alias_group")
        .groupBy("alias_group")
        .agg(F.min(struct("verdict", "rule")).alias("inherited"))
    )

    direct_verdicts = attach(page_aliases.drop("aliases"), rule_matches, "address")
    pages_with_group = assign_component(
        direct_verdicts, components, "address", "alias_group"
    )
    return attach(pages_with_group, group_verdicts, "alias_group").select(
        "page_id",
        urls.extract_host(address).alias("host"),
        urls.extract_path(address).alias("path"),
        "rule",
        coalesce("verdict", "inherited.verdict", lit(ALLOW)).alias("verdict"),
        "alias_group",
        when(col("rule").isNull(), col("inherited.rule")).alias("inherited_rule"),
    )


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``rule`` and ``verdict`` for each distinct ``address`` that matches a rule.

    A rule (verdict, host, path) matches by path prefix on its host and all subdomains. The longest
    rule wins, with ties going to allow. Rules without a host or a valid verdict are ignored, and a
    null path is treated as empty. Both lookups are equi-joins, so the rule list can be any size,
    and a host with many rules needs only one probe per page for each distinct path length.
    """
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).selectExpr(
        "lower(host) AS domain", "coalesce(path, '') AS prefix", "verdict"
    )
    prefix_lengths = valid_rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    host = urls.extract_host(col("address"))
    path = urls.extract_path(col("address"))
    suffixes = array(
        *(substring_index(host, ".", -n) for n in range(1, max_labels + 1))
    )
    domains = addresses.select(
        "address", explode(array_distinct(suffixes)).alias("domain")
    )
    prefixes = attach(domains, prefix_lengths, "domain", how="inner").select(
        "address",
        "domain",
        explode(transform("lengths", lambda length: left(path, length))).alias(
            "prefix"
        ),
    )
    rule = concat("domain", "prefix")
    return (
        attach(prefixes, valid_rules.distinct(), "domain", "prefix", how="inner")
        .groupBy("address")
        .agg(
            F.min(struct(-F.length(rule), "verdict", rule.alias("rule"))).alias("best")
        )
        .select("address", "best.rule", "best.verdict")
    )
