"""Tests for the Chinese restaurant process sampler and the Pitman-Yor language model built on it."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from atalaya.llm.pitman_yor import PitmanYorConfig, score_documents
from atalaya.llm.queries import document_perplexity
from atalaya.llm.queries_sql import UNIGRAM_SCORES_SQL
from atalaya.llm.seating import sample_table_counts, log_stirling
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    spaced_words,
)
from tests.support import assert_matches_sql

SHORT_CHAIN_PARAMS = {"burn_in": 1, "samples": 1}


def enumerate_seatings(num_customers):
    """Yield the table sizes for every seating arrangement (set partition) of distinguishable customers."""
    if not num_customers:
        yield []
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:n], size + 1, *sizes[n + 1 :]] for n, size in enumerate(sizes)
        )


def test_sampled_table_counts_match_exhaustive_enumeration():
    weights = Counter()
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            1.7 * math.prod(n - 0.6 for n in range(1, size)) for size in sizes
        )
    histogram = Counter(
        sample_table_counts(
            np.full(50_000, 6), np.full(50_000, 1.7), 0.6, np.random.default_rng(0)
        ).tolist()
    )
    assert all(
        histogram[num_tables] / 50_000
        == pytest.approx(weights[num_tables] / weights.total(), abs=0.01)
        for num_tables in range(8)
    )


def compute_standardized_error_and_spread(weight, discount):
    """Return the sample mean's absolute error and the sample standard deviation, both divided by the exact standard deviation."""
    log_weights = log_stirling(discount, 1500)[1500] + np.arange(1501) * math.log(
        weight
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    exact_mean = probs @ np.arange(1501)
    exact_std = (probs @ (np.arange(1501) - exact_mean) ** 2) ** 0.5
    samples = sample_table_counts(
        np.full(20_000, 1500),
        np.full(20_000, float(weight)),
        discount,
        np.random.default_rng(0),
    )
    return abs(samples.mean() - exact_mean) / exact_std, samples.std() / exact_std


@pytest.mark.parametrize("weight", [0.01, 3, 300, 30_000])
@pytest.mark.parametrize("discount", [0.5, 0.9])
def test_sampler_approximates_exact_distribution_for_large_counts(weight, discount):
    mean_error, std_ratio = compute_standardized_error_and_spread(weight, discount)
    assert mean_error < 0.5 and std_ratio == pytest.approx(1, rel=0.15)


def test_sampler_preserves_mean_but_underestimates_variance_when_one_table_dominates():
    mean_error, std_ratio = compute_standardized_error_and_spread(900, 0.9)
    assert mean_error < 0.5 and 0.5 < std_ratio < 1


def test_text_probabilities_sum_to_one(spark):
    """Scores for texts of up to two words determine the Markov transition matrix, up to a per-word scale factor."""
    rng = random.Random(0)
    words = ["a", "b", "c", "never-seen"]
    train_texts = [
        " ".join(rng.choices("abc", [5, 2, 1], k=rng.randrange(6))) for _ in range(60)
    ]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    docs_df = documents(spark, enumerate(eval_texts + train_texts))
    scored_df = score_documents(
        docs_df, col("doc_id") >= 21, PitmanYorConfig(samples=2)
    )
    probs = 10 ** np.array([row.score for row in sorted(scored_df.collect())[:21]])
    single_word_probs = probs[1:5]
    transitions = probs[5:].reshape(4, 4) / probs[1:5, None]
    assert probs[0] + single_word_probs @ np.linalg.solve(
        np.eye(4) - transitions, np.ones(4)
    ) == pytest.approx(1, abs=1e-5)


def test_score_matches_closed_form_without_repeated_bigrams(spark):
    config = PitmanYorConfig(
        discount=0.5,
        strength=2,
        parent_discount=0.25,
        parent_strength=1,
        **SHORT_CHAIN_PARAMS,
    )
    scored_df = score_documents(
        documents(spark, [(1, "A b"), (2, "a z")]), col("doc_id") == 1, config
    )
    unseen_word_prob = (1 + 0.25 * 3) / 4 / (1 + 3)
    seen_word_prob = unseen_word_prob + (1 - 0.25) / (1 + 3)
    seen_bigram_prob = (1 - 0.5 + (2 + 0.5) * seen_word_prob) / (2 + 1)
    expected = [
        seen_bigram_prob**3,
        seen_bigram_prob * (2 + 0.5) * unseen_word_prob / (2 + 1) * seen_word_prob,
    ]
    assert [10**row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-6
    )


def test_learns_markov_chain_across_blocks_regardless_of_partitioning(spark):
    rng = random.Random(1)
    random_walks = (np.cumsum(rng.choices([1, 2], k=60)) % 50 for _ in range(300))
    docs_df = documents(
        spark,
        (
            (n, " ".join(f"w{state}" for state in walk))
            for n, walk in enumerate(random_walks)
        ),
    )
    config = PitmanYorConfig(block_tokens=1200, burn_in=2, samples=1)
    train_filter = col("doc_id") >= 30
    scored_rows = sorted(score_documents(docs_df, train_filter, config).collect())
    assert scored_rows == sorted(
        score_documents(docs_df.repartition(5), train_filter, config).collect()
    )
    assert all(
        2 < row.perplexity < 3 and row.score > row.base_score
        for row in scored_rows[:30]
    )


@pytest.mark.parametrize("learn", ["doc_id > 0", "false"])
def test_scores_all_edge_case_rows(spark, learn):
    rows = score_documents(
        make_edge_case_documents(spark),
        expr(learn),
        PitmanYorConfig(block_tokens=20_000, **SHORT_CHAIN_PARAMS),
    ).collect()
    expected = Counter(
        (doc_id, len(spaced_words(text)) + 1) for doc_id, text in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected
    assert all(row.held_out for row in rows if row.doc_id is None)
    assert all(
        (
            -math.inf < row.score < 0
            if row.train_tokens
            else row.score == row.base_score == 0
        )
        for row in rows
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        score_documents(
            documents(spark, []), lit(True), PitmanYorConfig(**SHORT_CHAIN_PARAMS)
        ).collect()
        == []
    )


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir, tmp_path
):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in table["doc_id"].to_pylist()
    ]
    pq.write_table(
        table.append_column("held_out", pa.array(held_out)),
        tmp_path / "documents.parquet",
    )
    scored_df = document_perplexity(spark, sample_dir)
    assert_matches_sql(
        scored_df.drop("score", "perplexity"), UNIGRAM_SCORES_SQL, tmp_path
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("avg(int(score > base_score))")
        .first()[0]
        > 0.9
    )
