"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from atalaya.llm.components import find_numeric_components
from atalaya.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from atalaya.llm.queries import near_copies
from atalaya.llm.queries_sql import NEAR_COPIES_SQL
from atalaya.llm.similarity import SimilarityConfig
from atalaya.operators.joins import BROADCAST_BYTES
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    spaced_words,
)
from tests.support import assert_matches_sql


def brute_force_duplicate_groups(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in map(spaced_words, texts)
    ]
    group_ids = list(range(len(texts)))
    for i, j in combinations(group_ids[:], 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_id, n == group_id, group_ids.count(group_id))
        for n, group_id in enumerate(group_ids)
    ]


def make_edge_case_texts():
    """Generate texts near and exactly at the similarity threshold, a long transitive chain, and boilerplate-heavy texts."""
    rng = random.Random(0)
    base_words = generate_text("base", 90).split()
    chain_words = generate_text("chain", 400).split()
    variants = [
        " ".join(word if rng.random() > 0.035 else f"edit{n}" for word in base_words)
        for n in range(160)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)
    ]
    boilerplate_texts = [
        f"{generate_text('frame', 60)} {generate_text(n, 4 + n % 30)}"
        for n in range(120)
    ]
    boundary_texts = [
        "a b c d e f g h",
        "a b c d e f g",
        "A b  c\nd e f g",
        "a b c d e",
        "b c",
        "B C",
        "c b",
        "b c d",
    ]
    texts = variants + chain_texts + boilerplate_texts + boundary_texts
    rng.shuffle(texts)
    return texts


def test_matches_brute_force_with_skewed_buckets_small_tiles_and_broadcast_disabled(
    spark, configure
):
    configure(BROADCAST_BYTES, -1)
    texts = make_edge_case_texts()
    duplicates_df = find_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(shingle_words=4),
        tile_shingles=12_000,
    )
    assert sorted(duplicates_df.collect()) == brute_force_duplicate_groups(texts, 4)


def test_keeps_one_row_per_group_for_edge_cases(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and Counter(
        row[:2] for row in deduplicated_df.collect()
    ) == Counter(set(make_edge_case_rows()))


def test_duplicate_ids_do_not_merge_groups_and_null_ids_sort_last(spark):
    long_text = generate_text("one", 20_000)
    short_text = generate_text("other", 50)
    docs_df = documents(
        spark,
        [
            (None, long_text),
            (5, f"{long_text} more"),
            (5, short_text),
            (2, f"{short_text} more"),
            (9, None),
        ],
    )
    rows = (
        find_near_duplicates(docs_df).select("doc_id", "component_id", "kept").collect()
    )
    assert set(map(tuple, rows)) == {
        (None, 5, False),
        (5, 5, True),
        (5, 2, False),
        (2, 2, True),
        (9, 9, True),
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(near_copies(spark, sample_dir), NEAR_COPIES_SQL, sample_dir)


@pytest.mark.parametrize("task_links", [150, 1000])
def test_connected_components_are_independent_of_task_count(spark, task_links):
    nodes = random.Random(2).sample(range(10_000), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges_df = spark.createDataFrame(
        [edge for chain in chains for edge in pairwise(chain)], "one long, other long"
    )
    expected = [(node, min(chain)) for chain in chains for node in chain]
    assert sorted(find_numeric_components(edges_df, task_links).collect()) == sorted(
        expected
    )
