"""Tests comparing co-occurrence counts and graph algorithms with brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from atalaya.operators.cooccurrence import (
    count_repeated_cooccurrences,
    count_cooccurrences,
    explode_pairs_tiled,
)
from atalaya.operators.graph import connected_components, compute_degrees, page_rank
from atalaya.operators.joins import BROADCAST_BYTES

EDGE_SCHEMA = "word1 string, word2 string, weight bigint"


def make_word_sets_df(spark, posts):
    return spark.createDataFrame([(words,) for words in posts], "words array<string>")


def weights(edges_df):
    return {(edge.word1, edge.word2): edge.weight for edge in edges_df.collect()}


def test_each_pair_is_counted_once_per_post(spark):
    edges_df = count_cooccurrences(
        make_word_sets_df(spark, [list("baca"), list("ab"), list("ab"), ["z"], []])
    )
    assert weights(edges_df) == {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 1}
    assert sorted(compute_degrees(edges_df).collect()) == [
        ("a", 4, 2),
        ("b", 4, 2),
        ("c", 2, 2),
    ]


def test_duplicate_long_posts_are_exploded_across_multiple_tasks(spark):
    words = [f"w{i:04d}" for i in range(3000)]
    edges_df = count_repeated_cooccurrences(
        make_word_sets_df(spark, [words, words[::-1]])
    )
    assert edges_df.groupBy("weight").count().collect() == [(2, 3000 * 2999 // 2)]
    pairs_df = explode_pairs_tiled(
        make_word_sets_df(spark, [words]).selectExpr("*", "2 AS copies"), 256
    )
    partition_counts = (
        pairs_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 3000 * 2999 // 2 / 4


@pytest.mark.parametrize(
    ("long_post_words", "broadcast_bytes"),
    [(0, 2**20), (6, 2**20), (6, -1), (100, 2**20)],
)
def test_repeated_pair_counts_are_exact_for_any_long_post_threshold(
    spark, configure, long_post_words, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(long_post_words)
    posts = [
        [f"w{rng.randrange(70)}" for _ in range(rng.randrange(14))] for _ in range(60)
    ]
    posts += posts[:4]
    counts = Counter(
        pair for words in posts for pair in combinations(sorted(set(words)), 2)
    )
    expected = {pair: count for pair, count in counts.items() if count >= 2}
    assert (
        weights(
            count_repeated_cooccurrences(
                make_word_sets_df(spark, posts), long_post_words
            )
        )
        == expected
    )


def test_huge_post_avoids_quadratic_pair_explosion(spark):
    vocabulary = [f"w{i:05d}" for i in range(50_000)]
    short_posts = [
        vocabulary[start : start + 2] for start in range(0, len(vocabulary), 2)
    ]
    assert weights(
        count_repeated_cooccurrences(
            make_word_sets_df(spark, [vocabulary, *short_posts])
        )
    ) == {tuple(pair): 2 for pair in short_posts}


def test_page_rank_matches_reference_power_iteration(spark):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(6)] + [
        ("leaf0", "leaf1", 9),
        ("x", "y", 2),
    ]
    directed_edges = edges + [(dst, src, weight) for src, dst, weight in edges]
    degree = Counter()
    for word, _, weight in directed_edges:
        degree[word] += weight
    ranks = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(7):
        contributions = Counter()
        for word, neighbour, weight in directed_edges:
            contributions[neighbour] += ranks[word] * weight / degree[word]
        ranks = {
            word: 0.15 / len(degree) + 0.85 * contributions[word] for word in degree
        }
    actual = page_rank(
        spark.createDataFrame(edges, EDGE_SCHEMA), iterations=7
    ).collect()
    assert {row.word: row.centrality for row in actual} == pytest.approx(ranks)
    assert {row.word: row.degree for row in actual} == degree


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(4)
    words = [f"w{i:04d}" for i in rng.sample(range(5000), 700)]
    chain = words[:600]
    star = words[600:690]
    clique = words[690:698]
    pair = words[698:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], word) for word in star[1:]),
        *combinations(clique, 2),
        tuple(pair),
    ]
    actual = connected_components(
        spark.createDataFrame([(*edge, 1) for edge in edges], EDGE_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        (word, min(group)) for group in (chain, star, clique, pair) for word in group
    )
