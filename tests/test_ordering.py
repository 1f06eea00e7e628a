"""Tests that distributed, order-dependent computations match their sequential equivalents."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    rank,
    spark_partition_id,
    zeroifnull,
)

from atalaya.operators import ordering
from atalaya.operators.groups import top_per_group
from atalaya.operators.joins import (
    BROADCAST_BYTES,
    broadcast_join,
    choose_join,
    salted_join,
)
from atalaya.operators.latency import with_rolling_statistics
from atalaya.operators.windows import peaks
from tests.support import assert_same_rows, records


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows and their DataFrame: one key has 2/3 of the rows; ids cluster, with outliers past double precision."""
    rng = random.Random(5)
    ids = [*range(-100, 3400), *range(2**62, 2**62 + 100)]
    rows = [
        (n, rng.choice(["hot", "hot", f"k{n % 9}"]), float(rng.randint(-50, 3000)))
        for n in ids
    ]
    return rows, spark.createDataFrame(
        rng.sample(rows, len(rows)), "id bigint, key string, latency_ms double"
    )


def test_blocks_are_balanced_with_skewed_ids(skewed):
    _, df = skewed
    sizes = (
        df.groupBy(
            ordering.find_block_index(
                "id", ordering.estimate_block_bounds(df, "id", 12)
            )
        )
        .count()
        .collect()
    )
    assert len(sizes) == 12 and max(size for _, size in sizes) < 400


def test_running_aggregates_match_window_functions(skewed):
    _, df = skewed
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value_columns = {"before": col("latency_ms")}
    sums_df = df.withColumn(
        "before", zeroifnull(F.sum("latency_ms").over(preceding_window))
    )
    assert_same_rows(
        ordering.with_preceding_sums(df, ["key"], "id", value_columns), records(sums_df)
    )
    max_df = df.withColumn("before", F.max("latency_ms").over(preceding_window))
    assert_same_rows(
        ordering.with_preceding_max(df, ["key"], "id", value_columns), records(max_df)
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_rank_matches_window_function(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES, broadcast_bytes)
    scores = [None, 0.0, -0.0, 0.5, 0.5, *(n / 7 for n in range(60))] * 2
    df = spark.createDataFrame(list(enumerate(scores)), "id int, score double")
    expected_df = df.withColumn(
        "rank", rank().over(Window.orderBy(desc_nulls_last("score")))
    )
    assert_same_rows(ordering.with_rank(df, "score", "rank"), records(expected_df))


@pytest.mark.parametrize(("history", "chunk_rows"), [(1000, 700), (30, 100)])
def test_rolling_statistics_are_exact_across_chunks(skewed, history, chunk_rows):
    rows, df = skewed
    latencies, expected = defaultdict(list), []
    for row_id, key, latency in rows:
        latencies[key].append(latency)
        recent = sorted(latencies[key][-history:])
        mean = float(
            (Decimal(sum(recent)) / len(recent)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        p95 = recent[len(recent) * 95 // 100] if len(recent) > 20 else latency
        expected.append((row_id, key, latency, mean, p95))
    assert (
        sorted(with_rolling_statistics(df, "key", "id", history, chunk_rows).collect())
        == expected
    )


def make_trends_df(spark, totals, gaps):
    ends = [
        datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=sum(gaps[:n]))
        for n in range(len(totals))
    ]
    return spark.createDataFrame(
        list(zip(ends, totals)), "window_end timestamp, total bigint"
    )


def test_peak_baseline_mean_includes_current_window(spark):
    peaks_df = peaks(make_trends_df(spark, [1, 1, 1, 1, 30], [10, 200_000, 10, 90_000]))
    assert peaks_df.drop("window_end").collect() == [(30, 6.8, 4.4)]


def test_peaks_are_independent_of_chunk_size(spark):
    rng = random.Random(2)
    df = make_trends_df(
        spark,
        rng.choices([0, 0, 1, 4, 6, 25], k=300),
        rng.choices([10, 10, 100_000], k=300),
    )
    expected = records(peaks(df))
    assert expected
    assert_same_rows(peaks(df, chunk_rows=7), expected)


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    rows, df = skewed
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k1", 2), ("k1", 3), ("unused", 4)], "key string, value int"
    )
    joined_df = salted_join(df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, records(df.join(lookup_df, "key", "left")))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < len(rows) / 2
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    configure(BROADCAST_BYTES, 1000)
    assert choose_join(spark.range(10)) is broadcast_join
    assert choose_join(spark.range(1).selectExpr("repeat('x', 2000)")) is salted_join


def test_top_per_group_rejects_size_above_window_group_limit_threshold(skewed):
    with pytest.raises(ValueError):
        top_per_group(skewed[1], ["key"], ["id"], 1001, "rank")
