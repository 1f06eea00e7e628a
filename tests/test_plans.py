"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from atalaya.cli import discover_jobs
from atalaya.operators.classify import classify
from atalaya.operators.layout import repartition_if_small
from atalaya.sources.tables import load_lexicon, read_table


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(name):
        discover_jobs()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_classification_normalizes_and_matches_text_once_without_python_udfs_or_joins(
    plan,
):
    plan_text = plan("classify_posts")
    assert plan_text.count("lower(") == plan_text.count("regexp_extract_all(") == 1
    assert not [
        name
        for name in extract_operators(plan_text)
        if "Python" in name or "Join" in name
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("detect_hate_terms", "msg_id:bigint,text:string"),
        ("post_latency", "msg_id:bigint,received_at:timestamp,sent_at:string"),
        (
            "approx_distinct_authors",
            "author:string,is_hate_speech:boolean,is_terruco:boolean,processed_at:string",
        ),
    ],
)
def test_scan_prunes_unused_columns(plan, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan(name)


def test_filter_after_classification_is_pushed_down(spark, sample_dir, capsys):
    classified_df = classify(
        read_table(spark, sample_dir, "raw_posts"), load_lexicon(spark, sample_dir)
    )
    classified_df.filter("source = 'news' AND is_terruco").explain("formatted")
    plan_text = capsys.readouterr().out
    assert "EqualTo(source,news)" in plan_text and plan_text.count("lower(") == 1


def test_snapshot_pushes_down_record_id_lower_bound(plan):
    plan_text = plan("metrics_snapshot")
    assert (
        plan_text.count("PushedFilters")
        == plan_text.count("GreaterThanOrEqual(record_id")
        >= 1
    )


def test_duplicate_posts_are_dropped_before_shuffle(plan):
    plan_text = plan("load_classified_log")
    operators = extract_operators(plan_text)
    assert operators.count("Exchange") == 1 and operators.index(
        "WindowGroupLimit"
    ) < operators.index("Exchange")
    assert "PushedFilters: [IsNotNull(post_id)]" in plan_text


@pytest.mark.parametrize("name", ["topic_toxicity_daily", "party_sentiment_daily"])
def test_deduplication_does_not_shuffle_text_column(plan, name):
    (shuffled_columns,) = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(post_id",
        plan(name),
    )
    assert "text#" not in shuffled_columns


@pytest.mark.parametrize(
    "name", ["sla_running_counts", "rolling_latency", "unify_datasets"]
)
def test_ordering_avoids_single_partition_exchange(plan, name):
    assert "SinglePartition" not in plan(name)


@pytest.mark.parametrize(
    "name",
    ["metrics_snapshot", "timeline_series", "burst_top_authors", "corpus_summary"],
)
def test_plan_has_no_cross_joins(plan, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan(name))
    )


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores + 1)
    assert repartition_if_small(partitioned_df, "id") is partitioned_df
    assert repartition_if_small(
        spark.range(100, numPartitions=1), "id"
    ).rdd.getNumPartitions() == min(cores, 8)
