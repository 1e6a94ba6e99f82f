"""Column expressions for parsing URLs and extracting page aliases.

An *address* is a normalized URL: its lowercased host, its path and its query. The scheme and
fragment are dropped because they don't distinguish pages.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

# Comments and scripts are matched outside the capture group, so tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
_MIRROR_SUBDOMAIN = r"^(?:www|m|amp)\.(?=[^/?.]+\.)"
_TRACKING_PARAMETER = r"^(?:utm_\w+|gclid|fbclid|msclkid)="


def normalize_url(url: Column) -> Column:
    """Normalize a URL to an address. Return null if the URL is null or has no ``://``."""
    host, path_and_query = (
        regexp_extract(url, "://([^/?#]*)([^#]*)", group) for group in (1, 2)
    )
    lowercase_host = translate(host, ascii_uppercase, ascii_lowercase)
    return when(url.contains("://"), concat(lowercase_host, path_and_query))


def extract_host(address: Column) -> Column:
    return coalesce(regexp_extract(address, "^[^/?]*", 0), lit(""))


def extract_path(address: Column) -> Column:
    return coalesce(regexp_extract(address, "^[^/?]*([^?]*)", 1), lit(""))


def extract_declared_aliases(address: Column, html: Column) -> Column:
    """Extract the target addresses of a page's canonical links and meta refresh redirects."""
    tags = regexp_extract_all(coalesce(html, lit("")), lit(_LINK_OR_META_TAG), 1)
    links = F.filter(
        transform(array_remove(tags, ""), _extract_link), lambda link: link != ""
    )
    return array_compact(transform(links, lambda link: _resolve_link(address, link)))


def canonicalize_address(address: Column) -> Column:
    """Strip the mirror subdomain and tracking parameters, as site redirects conventionally do."""
    query_params = F.filter(
        split(regexp_extract(address, r"(?s)\?(.*)", 1), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    host_and_path = regexp_replace(
        substring_index(address, "?", 1), _MIRROR_SUBDOMAIN, ""
    )
    canonical = concat(host_and_path, lit("?"), array_join(query_params, "&"))
    return regexp_replace(canonical, r"\?\z", "")


def _extract_link(tag: Column) -> Column:
    is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)\bcanonical\b"
    )
    is_refresh = tag.rlike("(?i)^meta") & (
        lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    link = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET, 1),
    )
    return replace(btrim(link, lit(" \t\r\n")), lit("&amp;"), lit("&"))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return btrim(value, lit("\"'"))


def _resolve_link(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the ``base`` address. Return null for schemes like ``mailto:``."""
    path = regexp_extract(link, "^[^?#]*", 0)
    query = regexp_extract(link, "^[^?#]*([^#]*)", 1)
    base_dir = concat(lit("/"), regexp_extract(extract_path(base), "(?s)^/(.*/)", 1))
    full_path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), normalize_url(link))
        .when(link.startswith("//"), normalize_url(concat(lit(":"), link)))
        .when(link.startswith("#"), base)
        .otherwise(concat(extract_host(base), _remove_dot_segments(full_path), query))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_extract(acc, "(?s)^(.*)/", 1))
            .otherwise(concat(acc, segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        regexp_extract_all(terminated_path, lit("/[^/]*"), 0), lit(""), apply_segment
    )
