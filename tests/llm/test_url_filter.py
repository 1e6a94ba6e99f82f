"""Tests for URL rules and their propagation to aliases. All URLs and pages are synthetic."""

from __future__ import annotations

import re
from urllib.parse import urljoin

from pyspark.sql.functions import col

from tests.comparing import sorted_tuples
from tests.llm.corpus import create_df, physical_plan, read_sample_rows
from tillbook.llm import queries, urls
from tillbook.llm.url_filter import classify_pages, create_rules_df

PAGES_SCHEMA = "page_id long, url string, html string, verdict string"


def reference_verdict(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def run_url_filter(spark, pages, redirects=None, rules=queries.URL_RULES):
    pages_df = create_df(spark, [(*page, "clash") for page in pages], PAGES_SCHEMA)
    redirects_df = redirects and create_df(
        spark, redirects, "url string, target string"
    )
    return classify_pages(pages_df, create_rules_df(spark, rules), redirects_df)


def canonical_link_tag(url):
    return f'<LINK href="{url}" rel=canonical>'


def test_longest_matching_rule_takes_precedence(spark):
    page_urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "HTTP://Blog.EXAMPLE.org/es/1",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://example.org:80/es/",
        "http://example.org",
        "http://example.org?u=http://a.com/de/",
        "http://org/en/1#x",
        "http://example.org/en/12?x",
        "http://É.com/de/\n",
        "http://" + "a." * 5000 + "com/fr/" + "x" * 50_000,
    ]
    pages = [(page_id, url, None) for page_id, url in enumerate(page_urls)]
    pages += [(None, page_urls[4], ""), pages[4]]
    result = run_url_filter(spark, pages)
    actual = sorted_tuples(result, "page_id", "host", "path", "rule", "verdict")
    assert sorted(actual, key=str) == sorted(
        ((n, *reference_verdict(url)) for n, url, _ in pages), key=str
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result))


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    blocked = "http://a.com/de/"
    allowed = "http://a.com/fr/"
    refresh_tag = "<meta http-equiv='Refresh' content='0; URL=//hop.test/0'>"
    pages = [
        (1, "http://mirror.test/a", canonical_link_tag(blocked + "1")),
        (2, "http://mirror.test/dir/b", canonical_link_tag("../a#top")),
        (3, "https://www.mirror.test/a?utm_source=x", None),
        (4, "http://short.test/", refresh_tag),
        (
            5,
            "http://both.test/",
            canonical_link_tag(blocked + "2") + canonical_link_tag(allowed),
        ),
        (6, blocked + "2", None),
        (
            7,
            "http://quoted.test/",
            f"<!-- {canonical_link_tag(blocked)} --><script>{refresh_tag}</script>",
        ),
        (8, "http://styled.test/", f'<link rel="stylesheet" href="{blocked}">'),
        (9, None, canonical_link_tag(blocked)),
    ]
    hops = [(f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(12)]
    result = run_url_filter(
        spark, pages, [*hops, ("http://hop.test/12", blocked + "3"), (None, blocked)]
    )
    assert sorted_tuples(result, "page_id", "verdict", "inherited_rule") == [
        *((page_id, "block", "com/de/") for page_id in (1, 2, 3, 4)),
        (5, "allow", "com/fr/"),
        (6, "block", None),
        *((page_id, "allow", None) for page_id in (7, 8, 9)),
    ]


def test_ties_resolve_to_allow_and_empty_inputs_are_supported(spark):
    pages = [(1, "http://a.b/cd", None)]
    tied_rules = [("block", "a.b", "/"), ("allow", "b", "/cd")]
    assert sorted_tuples(
        run_url_filter(spark, pages, rules=tied_rules), "rule", "verdict"
    ) == [("b/cd", "allow")]
    assert sorted_tuples(run_url_filter(spark, pages, rules=[]), "rule", "verdict") == [
        (None, "allow")
    ]
    assert run_url_filter(spark, []).isEmpty()


def test_relative_link_resolution_matches_urljoin(spark):
    links = [
        "g",
        "./g/",
        "/g",
        "//h.test/g",
        "?y",
        "g?y#s",
        "#s",
        ".",
        "..",
        "../../../g",
        "g/../h",
    ]
    cases = [
        (base, link)
        for base in ("http://a.test/b/c/d?q", "http://a.test")
        for link in links
    ]
    pages_df = create_df(
        spark,
        [(base, canonical_link_tag(link)) for base, link in cases],
        "url string, html string",
    )
    result = pages_df.select(
        urls.extract_declared_aliases(urls.normalize_url(col("url")), col("html"))
    )
    expected = [
        urljoin(*case).removeprefix("http://").partition("#")[0] for case in cases
    ]
    assert [row[0] for row in result.collect()] == [[url] for url in expected]


def test_sample_page_verdicts_match_reference(spark, sample_dir):
    pages = read_sample_rows(sample_dir("sf0.01"), "pages")
    result = queries.url_verdicts(spark, sample_dir("sf0.01"))
    expected = sorted(
        (page["page_id"], *reference_verdict(page["url"])) for page in pages
    )
    assert (
        sorted_tuples(result, "page_id", "host", "path", "rule", "verdict") == expected
    )
