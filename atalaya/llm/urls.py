"""Column functions for parsing and normalizing URLs and extracting a page's alias URLs from its HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from atalaya.functions.expressions import bind
from atalaya.llm.rows import lower_ascii

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_\w*|fbclid|gclid|ref)(?:=|\z)"
_COMMENT_OR_TAG_PATTERN = r"(?s)<(?:!--.*?(?:-->|\z)|(?i:link|meta)\s[^<>]*+>)"
_CANONICAL_LINK_PATTERN = r"""(?is)\A<link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^\s"'>]+)"""
_META_REFRESH_PATTERN = r"""(?is)\A<meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^\s"'>]+)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return bind(
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 1), lower_ascii
    )


def extract_path(url: Column) -> Column:
    """Extract the path, between the host and the next ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Normalize URL variants that servers routinely redirect between; return null if there is no host.

    Strips the scheme, ``www.``, trailing slash, tracking parameters and fragment.
    """
    query_params = F.filter(
        split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    host_and_path = concat(
        regexp_replace(extract_host(url), r"\Awww\.", ""),
        regexp_replace(extract_path(url), r"/\z", ""),
    )
    return when(
        extract_host(url) != "",
        concat(host_and_path, lit("?"), array_join(query_params, "&")),
    )


def resolve(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""

    def apply_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", segments)
            .otherwise(array_append(segments, segment))
        )

    link_path = regexp_extract(link, r"\A[^?#]*", 0)
    base_dir = regexp_replace(extract_path(base_url), r"/[^/]*+\z", "")
    path = (
        when(link_path == "", extract_path(base_url))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat_ws("/", base_dir, link_path))
    )
    normalized_path = array_join(
        aggregate(split(path, "/"), array().cast("array<string>"), apply_segment), "/"
    )
    origin = regexp_extract(base_url, r"(?s)\A.*?://[^/?#]*", 0)
    return (
        when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*+:"), link)
        .when(
            link.startswith("//"), concat_ws(":", substring_index(origin, ":", 1), link)
        )
        .otherwise(concat(origin, normalized_path, regexp_extract(link, r"[?#].*", 0)))
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract canonical link and meta refresh targets as absolute URLs, ignoring HTML comments."""

    def extract_target(tag: Column) -> Column:
        raw_target = concat(
            regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return replace(raw_target, lit("&amp;"), lit("&"))

    targets = transform(
        regexp_extract_all(html, lit(_COMMENT_OR_TAG_PATTERN), 0), extract_target
    )
    return transform(array_remove(targets, ""), lambda link: resolve(url, link))
