"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import random
import re
from collections import Counter

import pytest

from atalaya.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from atalaya.llm.queries import benchmark_overlap
from atalaya.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from atalaya.operators.joins import BROADCAST_BYTES
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def slide(text, benchmark_items, min_match_percent):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in benchmark_items:
        item = tokenize_words(item)
        window_size, ngram_size = min(len(item), 10), min(len(item), 3)
        for window in (
            item[n : n + window_size]
            for n in range(len(item) - window_size + 1)
            if window_size
        ):
            for start in range(len(words) - window_size + 1):
                matches = [
                    window[n : n + ngram_size]
                    == words[start + n : start + n + ngram_size]
                    for n in range(window_size - ngram_size + 1)
                ]
                if 100 * sum(matches) >= min_match_percent * len(matches):
                    matched_positions |= set(range(start, start + window_size))
                    matched_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    )


@pytest.mark.parametrize(
    ("matching", "broadcast_bytes"),
    [
        (ContaminationConfig(), 2**20),
        (ContaminationConfig(percent=60, sieve_bits=8), -1),
    ],
)
def test_find_contamination_matches_brute_force(
    spark, configure, matching, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(0)
    vocabulary = ["ab", "Cd", "ñu", "Ñu", "7"]
    passages = [rng.choices(vocabulary, k=size) for size in (25, 14, 10, 9, 5)]
    items = [*enumerate(map(" ".join, passages), 8), (8, "rare"), (30, "two words")]
    items += [(None, "no id"), (31, "?!"), (32, None)]
    texts = [
        "RARE",
        "two",
        "words two-words",
        "there is no_id",
        *map(" ".join, passages),
    ]
    for _ in range(120):
        words = rng.choice(passages)[rng.randrange(4) :][: rng.randrange(7, 25)]
        words = [word if rng.random() > 0.04 else "other" for word in words]
        padding = [rng.choices(vocabulary, k=rng.randrange(8)) for _ in range(2)]
        texts.append(
            rng.choice([" ", ", ", "\n"]).join(padding[0] + words + padding[1])
        )
    contamination_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, items * 2),
        matching,
    )
    expected = [
        (n, *slide(text, items, matching.percent)) for n, text in enumerate(texts)
    ]
    assert sorted(contamination_df.drop("spans").collect()) == expected


def test_drops_only_contaminated_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    contaminated_texts = [
        generate_text("one", 30),
        generate_text("no id", 30),
        generate_text("long", 60_000),
    ]
    clean_df = drop_contaminated(
        docs_df,
        make_benchmark_df(
            spark, [(1, " ".join(text.split()[-12:])) for text in contaminated_texts]
        ),
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        row for row in make_edge_case_rows() if row[1] not in contaminated_texts
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "word")])
        ).collect()
        == []
    )
    contamination_df = find_contamination(
        documents(spark, [(1, "two words")]), make_benchmark_df(spark, [])
    )
    assert contamination_df.collect() == [(1, 2, 0, [], [], False)]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_overlap(spark, sample_dir), BENCHMARK_OVERLAP_SQL, sample_dir
    )
