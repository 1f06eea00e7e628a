"""Tests for the error bounds of approximate aggregates and for model behavior."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from atalaya.filesystem import Location
from atalaya.operators import naive_bayes
from atalaya.plans import common_sql
from atalaya.plans.authors import approx_distinct_authors
from atalaya.plans.keywords import tfidf_features
from atalaya.plans.keywords_sql import HATE_POSTS, explode_words
from atalaya.plans.latency import approx_latency_percentiles
from atalaya.plans.models import (
    QUALITY_FILE,
    hate_text_model,
    hate_theme_clusters,
    hate_model_table,
)
from tests.brute_force import parse_annotated_rows, murmur3
from tests.support import (
    assert_same_rows,
    records,
    run_duckdb_sql,
    read_table_records,
    write_table,
)


def test_tfidf_features(spark, data_dir):
    tokens = records(
        run_duckdb_sql(f"FROM {explode_words(HATE_POSTS, 'post_id')}", data_dir)
    )
    num_posts = len(run_duckdb_sql(f"SELECT post_id FROM {HATE_POSTS}", data_dir))
    term_freqs = Counter(
        (token["post_id"], murmur3(token["word"].encode()) % 2000) for token in tokens
    )
    doc_freqs = Counter(feature for _, feature in term_freqs)
    idf = {
        feature: math.log((num_posts + 1) / (freq + 1)) if freq >= 2 else 0.0
        for feature, freq in doc_freqs.items()
    }
    expected = [
        {
            "post_id": post_id,
            "feature": feature,
            "term_freq": count,
            "weight": count * idf[feature],
        }
        for (post_id, feature), count in term_freqs.items()
    ]
    assert_same_rows(tfidf_features(spark, data_dir), expected)


@pytest.mark.parametrize(
    "data_dir", ["large_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_distinct_author_error_is_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT coalesce(processed::date::varchar, 'all') AS period, count(*) AS records,
            count(DISTINCT author) AS authors,
            count(DISTINCT author) FILTER (is_hate_speech OR is_terruco) AS toxic_authors
        FROM {common_sql.TIMED_RECORDS} WHERE author != '' GROUP BY ROLLUP (processed::date)"""
    exact_by_period = {
        row["period"]: row for row in records(run_duckdb_sql(sql, data_dir))
    }
    estimates = records(approx_distinct_authors(spark, data_dir))
    assert sorted(row["period"] for row in estimates) == sorted(exact_by_period)
    for row in estimates:
        expected = exact_by_period[row["period"]]
        assert row["records"] == expected["records"]
        for name in ("authors", "toxic_authors"):
            assert abs(row[name] - expected[name]) <= (
                max(2, 0.05 * expected[name]) if expected[name] else 0
            )


@pytest.mark.parametrize(
    "data_dir", ["large_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_latency_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = f"""
        SELECT {common_sql.SOURCE_OR_UNKNOWN}, {common_sql.from_epoch_seconds(common_sql.period("received_at", 3600))},
            list_sort(list({common_sql.latency("sent_at")}))
        FROM raw_posts WHERE {common_sql.parse_timestamp("sent_at")} IS NOT NULL GROUP BY ALL"""
    groups = {
        (source, hour): values
        for source, hour, values in map(
            dict.values, records(run_duckdb_sql(sql, data_dir))
        )
    }
    estimates = records(approx_latency_percentiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row["source"], row["hour_start"]]
        assert (row["posts"], row["max_ms"]) == (len(values), values[-1])
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]
        for quantile in (50, 95, 99):
            value, target_rank, tolerance = (
                row[f"p{quantile}_ms"],
                quantile / 100 * len(values),
                len(values) / 100 + 1,
            )
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(abs(rank - target_rank) <= tolerance for rank in ranks)


def test_hate_model_scores_every_labelled_text(spark, data_dir):
    predictions = {
        row.line_id: row for row in hate_text_model(spark, data_dir).collect()
    }
    examples = [
        row for row in parse_annotated_rows(data_dir) if row["text"] is not None
    ]
    assert sorted(predictions) == sorted(row["line_id"] for row in examples)
    results_by_text = defaultdict(set)
    for example in examples:
        row = predictions[example["line_id"]]
        assert row.label == example["is_hate_speech"] and 0 <= row.probability <= 1
        assert row.predicted == (row.probability > 0.5)
        results_by_text[example["text"]].add((row.fold, row.probability))
    assert all(len(results) == 1 for results in results_by_text.values())


def test_hate_model_meets_held_out_auc_threshold_and_can_be_reloaded(
    spark, large_dir, tmp_path
):
    held_out = (
        hate_text_model(spark, large_dir, tmp_path).filter("fold = 'test'").collect()
    )
    pos_scores, neg_scores = (
        [row.probability for row in held_out if row.label == label]
        for label in (True, False)
    )
    auc = (
        sum((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores)
        / len(pos_scores)
        / len(neg_scores)
    )
    assert auc >= 0.85
    assert json.loads((tmp_path / QUALITY_FILE).read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)

    text = next(
        row["text"]
        for row in parse_annotated_rows(large_dir)
        if row["line_id"] == held_out[0].line_id
    )
    new_posts_df = spark.createDataFrame(
        [(1, text), (2, "nuncavista"), (3, None)], "id int, text string"
    )
    scores = dict(
        naive_bayes.score(
            new_posts_df, hate_model_table(Location(spark, tmp_path)).read(), ["id"]
        ).collect()
    )
    assert scores[1] == held_out[0].probability and 0 < scores[2] == scores[3] < 1


def test_model_fit_on_empty_data_predicts_equal_class_probabilities(spark):
    model = naive_bayes.fit(spark.createDataFrame([], "text string, label boolean"))
    assert naive_bayes.score(
        spark.sql("SELECT 1 AS id, 'hola' AS text"), model, ["id"]
    ).collect() == [(1, 0.5)]


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    baseline = hate_text_model(spark, sample_dir).collect()
    held_out_positive_ids = {
        row.line_id for row in baseline if row.fold == "test" and row.label
    }
    lines = read_table_records(sample_dir, "annotated_lines")
    for line in lines:
        if line["line_id"] in held_out_positive_ids:
            line["line"] = line["line"].replace("\t1\t", "\t0\t")
    relabelled = hate_text_model(
        spark, write_table(tmp_path, "annotated_lines", lines)
    ).collect()
    assert sum(row.label for row in relabelled) < sum(row.label for row in baseline)
    assert {row.line_id: row.probability for row in relabelled} == {
        row.line_id: row.probability for row in baseline
    }


def test_theme_clusters_cover_every_hate_post(spark, data_dir):
    themes = hate_theme_clusters(spark, data_dir).collect()
    assert sum(theme.posts for theme in themes) == len(
        run_duckdb_sql(f"SELECT post_id FROM {HATE_POSTS}", data_dir)
    )
    assert all(theme.top_words for theme in themes if theme.theme is not None)


def test_clustering_recovers_synthetic_themes(spark, tmp_path):
    rng = random.Random(6)
    vocabularies = [
        [f"{theme}{i}" for i in range(10)] for theme in ("agua", "puerto", "mina")
    ]
    filler = [f"relleno{i}" for i in range(300)]
    texts = [
        " ".join(rng.sample(vocabularies[n % 3], 5) + rng.sample(filler, 4))
        for n in range(300)
    ]
    rows = [
        {"record_id": n, "post_id": str(n), "is_hate_speech": True, "text": text}
        for n, text in enumerate(texts)
    ]
    themes = hate_theme_clusters(
        spark, write_table(tmp_path, "classified_posts", rows), themes=3
    ).collect()
    assert sorted((sorted(theme.top_words), theme.posts) for theme in themes) == sorted(
        (v, 100) for v in vocabularies
    )
