"""Tests for the quality classifier and language identification, based on accuracy on held-out texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from atalaya.llm.language import (
    LanguageModel,
    identify_language,
    prefilter_sample_candidates,
    train_language_model,
)
from atalaya.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    fit,
    compute_log_count_ratios,
    score_quality,
    train_quality_model,
)
from atalaya.llm.queries import document_languages, quality_scores
from atalaya.llm.tables import read_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": "ta re mi so la ku",
    "bb": "sch ung ver ein keit ber",
    "cc": "ни ко ла ве ро ст",
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def make_graded_text(index):
    """Every third text is corrupted on purpose, made up for the test."""
    words = generate_text(index, 20 + index % 90).split()
    corrupted_variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return " ".join(words) if index % 3 else corrupted_variants[index // 3 % 3]


def test_log_count_ratios_use_smoothed_frequencies():
    ratios = compute_log_count_ratios(
        np.array([0, 1, 0, 1, 2]),
        np.array([0, 2, 3, 5]),
        np.array([True, True, False]),
        1.0,
    )
    assert ratios[:4] == pytest.approx(
        [*np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5)), 0]
    )


def test_coordinate_descent_converges_to_max_margin():
    model = fit(
        np.array([0, 1]),
        np.array([0, 1, 2]),
        np.array([True, False]),
        TrainingConfig(cost=10, tolerance=1e-6),
    )
    assert [*model.weights[:2], model.bias] == pytest.approx([1, 1, 0], abs=1e-4)


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(), TrainingConfig(max_examples=150, max_indicators=12_000)],
)
def test_rejects_held_out_low_quality_texts(spark, training):
    docs = documents(spark, ((n, make_graded_text(n)) for n in range(400)))
    model = train_quality_model(
        docs, make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(250)]), training
    )
    held_out = score_quality(docs.filter("doc_id >= 250"), model).collect()
    assert all(
        row.predicted == (row.doc_id % 3 > 0) and 0 <= row.score <= 1
        for row in held_out
    )


def test_quality_scoring_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = make_labels_df(
        spark,
        [
            (1, 0),
            (2, 0),
            (4, 1),
            (7, 1),
            (-8, 1),
            (-8, 1),
            (5, 0),
            (5, 1),
            (None, 1),
            (6, None),
        ],
    )
    rows = score_quality(
        docs, train_quality_model(docs, with_clashing_columns(labels))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert {row.doc_id: row.predicted for row in rows if row.doc_id in (1, 4, -8)} == {
        1: 0,
        4: 1,
        -8: 1,
    }


def test_quality_filter_keeps_all_rows_without_labels(spark):
    model = train_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert Counter(
        row[:2]
        for row in drop_low_quality(make_edge_case_documents(spark), model).collect()
    ) == Counter(make_edge_case_rows())
    assert score_quality(documents(spark, []), model).collect() == []


def test_quality_query_has_high_recall_on_held_out_labels(spark, sample_dir):
    predictions = (
        quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    recalls = (
        predictions.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(30)
    ]
    edge_cases = [(None, "aa"), ("12 34", "dd"), ("no language", None), *rows[:1] * 100]
    return train_language_model(
        with_clashing_columns(
            spark.createDataFrame(rows + edge_cases, "text string, lang string")
        )
    )


def test_language_dictionary_deduplicates_passages(language_model):
    assert (
        list(language_model.dictionaries) == list(SYLLABLES)
        and len(language_model.dictionaries["aa"]) < 31 * 200
    )


def test_prefilter_prunes_candidates_without_changing_sample(spark):
    candidates = spark.range(0, 50_000, 1, 20).selectExpr(
        "IF(id < 7, 'rare', 'common') AS lang", "xxhash64(id) AS draw"
    )
    all_rows = candidates.collect()
    filtered_rows = prefilter_sample_candidates(candidates, 100).collect()
    assert len(filtered_rows) < 300
    for lang in ("rare", "common"):
        expected, actual = (
            sorted(row.draw for row in rows if row.lang == lang)[:100]
            for rows in (all_rows, filtered_rows)
        )
        assert actual == expected


def test_identifies_language_from_full_text_of_unseen_documents(spark, language_model):
    texts = [
        generate_text("unseen", 25, syllables).upper()
        for syllables in SYLLABLES.values()
    ]
    texts.append(
        f"{generate_text(1, 3000, SYLLABLES['aa'])} {generate_text(2, 30_000, SYLLABLES['bb'])}"
    )
    rows = sorted(
        identify_language(documents(spark, enumerate(texts)), language_model).collect()
    )
    assert [row.best_lang for row in rows] == ["aa", "bb", "cc", "bb"]
    assert all(row.lang == row.best_lang and row.score > 0.99 for row in rows[:3])


def test_language_is_undetermined_when_scores_tie(spark):
    tied_model = LanguageModel({"aa": b"same sample text", "bb": b"same sample text"})
    assert identify_language(
        documents(spark, [(1, "sample")]), tied_model
    ).collect() == [(1, "aa", 0.5, 0.0, True, "und")]


def test_texts_without_letters_are_undetermined(spark, language_model):
    rows = identify_language(make_edge_case_documents(spark), language_model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert Counter(row.doc_id for row in rows if row.best_lang == "und") == Counter(
        [1, 2, 3, None]
    )
    assert identify_language(documents(spark, []), language_model).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(spark.createDataFrame([], "text string, lang string"))
    assert {
        row.lang
        for row in identify_language(make_edge_case_documents(spark), model).collect()
    } == {"und"}


def test_language_query_has_high_accuracy_on_held_out_texts(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.95
    )
