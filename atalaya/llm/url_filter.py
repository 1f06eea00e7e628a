"""URL allow and block rules, with blocks propagated to every alias of a blocked URL.

Redirects and canonical links identify two URLs as the same page. The connected components of those
links form the alias groups. A rule that matches a URL directly always takes precedence, so an explicit
allow overrides an inherited block. Allows are never inherited: linking to an allowed site does not unblock a URL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, length, lit

from atalaya.filesystem import materialize
from atalaya.llm.components import find_components, with_component
from atalaya.llm.rows import lower_ascii
from atalaya.llm.urls import (
    normalize_url,
    extract_alias_urls,
    extract_host,
    extract_path,
)
from atalaya.operators.joins import lookup_join


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each ``url`` matched on ``host`` and ``path``.

    Both joins are equi-joins: each URL is expanded to its host suffixes, and then to path prefixes of only
    the lengths used by that suffix's rules. This scales to any number of rules and pages per host.
    """
    rules = rules.filter("host IS NOT NULL AND verdict IN ('allow', 'block')").select(
        lower_ascii(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rules = materialize(rules.distinct())
    max_labels = rules.selectExpr("max(size(split(suffix, '[.]')))").first()[0] or 1
    suffixes_expr = f"explode(array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))))"
    prefix_lengths = rules.select("suffix", length("prefix").alias("chars")).distinct()
    suffix_matches = lookup_join(
        urls.selectExpr("url", "path", f"{suffixes_expr} AS suffix"),
        prefix_lengths,
        ["suffix"],
    )
    prefixes = suffix_matches.selectExpr("url", "suffix", "left(path, chars) AS prefix")
    rule_matches = lookup_join(prefixes, rules, ["suffix", "prefix"])
    best_match_expr = "max(struct(length(suffix || prefix), verdict = 'allow', suffix || prefix AS rule, verdict)) AS winner"
    return (
        rule_matches.groupBy("url")
        .agg(expr(best_match_expr))
        .select("url", "winner.rule", "winner.verdict")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each page.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``redirects``, the crawler's log, has ``url`` and
    ``target``; neither has to appear in ``pages``. ``rules`` has ``host``, ``path`` and a ``verdict`` of ``allow``
    or ``block``. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match takes precedence, with ties resolved to allow. A page with no matching rule is blocked if
    any of its aliases is, and allowed otherwise. ``blocked_alias`` is the first such alias in sort order.

    A URL that is null or has no ``://`` has an empty host and path and no aliases. Null HTML has no links,
    and HTML of any length is scanned in full. Redirects may form cycles. Rules without a host or verdict
    are ignored, and a null rule path is treated as empty. Every row is evaluated, including duplicates and
    rows with null ids. Other columns are ignored. Empty ``pages`` returns no rows, and empty ``rules`` blocks nothing.
    """
    url = col("url")
    url_columns = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        normalize_url(url).alias("address"),
    )
    pages = materialize(
        pages.select(
            "page_id",
            "url",
            *url_columns,
            extract_alias_urls(url, col("html")).alias("targets"),
        )
    )
    links = pages.select("url", explode("targets").alias("target"))
    links = materialize(
        links if redirects is None else links.union(redirects.select("url", "target"))
    )
    alias_components = find_components(
        materialize(
            links.select(
                *(normalize_url(col(name)).alias(name) for name in links.columns)
            )
        )
    )

    pages = pages.drop("targets")
    linked_urls = links.selectExpr("explode(array(url, target)) AS url").select(
        "url", *url_columns
    )
    urls = materialize(
        pages.drop("page_id")
        .union(linked_urls)
        .filter("address IS NOT NULL")
        .distinct()
    )
    rule_matches = materialize(match_rules(urls, rules))
    blocked_urls = with_component(
        rule_matches.filter("verdict = 'block'").select("url", url_columns[2]),
        "address",
        alias_components,
    )
    blocked_components = materialize(
        blocked_urls.groupBy("component").agg(F.min("url").alias("blocked_alias"))
    )

    pages_with_rules = with_component(
        lookup_join(pages, rule_matches, ["url"], "left"), "address", alias_components
    )
    return lookup_join(
        pages_with_rules, blocked_components, ["component"], "left"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, IF(blocked_alias IS NULL, 'allow', 'block')) AS verdict",
        "IF(rule IS NULL, blocked_alias, NULL) AS blocked_alias",
    )
