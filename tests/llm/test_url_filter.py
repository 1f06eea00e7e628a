"""Tests for URL filter rules and block propagation to URL aliases. All sites are fictional."""

from collections import Counter
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from atalaya.llm.url_filter import apply_url_rules
from atalaya.llm.urls import extract_alias_urls, resolve
from atalaya.operators.joins import BROADCAST_BYTES
from tests.llm.corpora import with_clashing_columns
from tests.support import evaluate

RULES = [
    ("bad.example", "/", "block"),
    ("bad.example", "/fine", "allow"),
    ("Good.example", None, "allow"),
    ("tie.example", "/", "block"),
    ("tie.example", "/", "allow"),
    (None, "/", "block"),
    ("other.example", "/", None),
]


def run_url_filter(spark, pages, redirects=(), rules=RULES):
    def make_df(rows, schema):
        return spark.createDataFrame(list(rows), schema).coalesce(1)

    return apply_url_rules(
        with_clashing_columns(make_df(pages, "page_id long, url string, html string")),
        make_df(rules, "host string, path string, verdict string"),
        with_clashing_columns(make_df(redirects, "url string, target string")),
    ).collect()


def make_canonical_link_html(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_link_resolution_matches_urljoin(spark):
    base_url = "https://a.example/one/two/page?q=1"
    links = [
        "http://b.example/x",
        "//b.example/x",
        "/top?a=/b",
        "next",
        "./next#part",
        "../up",
        "../../../up",
        "?q=2",
    ]
    assert evaluate(spark, links, resolve(lit(base_url), col("value"))) == [
        urljoin(base_url, link) for link in links
    ]


def test_extracts_canonical_and_meta_refresh_urls_outside_html_comments(spark):
    html = f"""<LINK HREF='/a?x=1&amp;y=2' REL=canonical><link rel="stylesheet" href="/b"><!-- {make_canonical_link_html("/c")} -->
        {"<p>filler <" * 50_000}<meta content="0; URL=/d" http-equiv="Refresh">
        <meta http-equiv="refresh" content="5">"""
    alias_urls = evaluate(
        spark, [html, ""], extract_alias_urls(lit("http://a.example/"), col("value"))
    )
    assert alias_urls == [["http://a.example/a?x=1&y=2", "http://a.example/d"], []]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://Sub.BAD.example/Fine?x#y": (
            "sub.bad.example",
            "/Fine",
            "bad.example/",
            "block",
        ),
        "http://bad.example/finer": (
            "bad.example",
            "/finer",
            "bad.example/fine",
            "allow",
        ),
        "http://notbad.example/": ("notbad.example", "/", None, "allow"),
        "http://good.example?to=http://bad.example/": (
            "good.example",
            "",
            "good.example",
            "allow",
        ),
        "http://tie.example/": ("tie.example", "/", "tie.example/", "allow"),
        "http://other.example/": ("other.example", "/", None, "allow"),
        "bad.example/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, [(None, url, None) for url in expected] * 2)
    assert Counter(row[1:5] for row in rows) == Counter([*expected.values()] * 2)


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_block_propagates_to_aliases_unless_explicitly_allowed(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    hops = [f"http://hop.example/{n}" for n in range(12)]
    redirects = [
        *zip(hops, hops[1:]),
        (hops[-1], hops[5]),
        (hops[-1], "http://bad.example/x"),
        (None, hops[0]),
    ]
    pages = [
        (1, "https://www.hop.example/0/?utm_source=feed#top", ""),
        (2, "http://mirror.example/", make_canonical_link_html(hops[3])),
        (3, "http://good.example/", make_canonical_link_html(hops[3])),
        (4, "http://behind.example/", make_canonical_link_html("http://good.example/")),
        (5, "http://hop.example/0?page=2", ""),
        (
            6,
            "http://bad.example/y",
            make_canonical_link_html("http://good.example/other"),
        ),
        (7, "http://clean.example/", make_canonical_link_html("/index")),
    ]
    inherited_block = ("block", "http://bad.example/x")
    expected = [
        inherited_block,
        inherited_block,
        ("allow", None),
        inherited_block,
        ("allow", None),
        ("block", None),
        ("allow", None),
    ]
    assert [
        row[-2:] for row in sorted(run_url_filter(spark, pages, redirects))
    ] == expected


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, []) == []
    assert [
        row.verdict
        for row in run_url_filter(spark, [(1, "http://bad.example/", "")], rules=[])
    ] == ["allow"]
