"""The dashboard's panels, computed from the logs. ``streaming.panels`` reads them from live tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, struct, zeroifnull

from atalaya.filesystem import checkpoint
from atalaya.functions.times import parse_timestamp, period_number
from atalaya.functions.verdicts import detection_count_aggs
from atalaya.operators import boards, windows
from atalaya.operators.classify import with_topics
from atalaya.operators.latency import (
    HISTORY_SIZE,
    SLA_MS,
    history_statistics,
    sla_alerts,
)
from atalaya.operators.layout import repartition_if_small
from atalaya.operators.timeline import LOOK_BACKS, compute_rate_series, rate_trends
from atalaya.sources.posts import message_latencies
from atalaya.sources.tables import load_lexicon, read_table

_IDS_PER_BLOCK = 4096


def _aggregate_by_slide_and_block(records: DataFrame) -> DataFrame:
    """Pre-aggregate all snapshot counts in one scan, by trend ``slide`` and ``block`` of consecutive record ids."""
    slide = period_number(
        parse_timestamp("processed_at"), windows.TREND_SLIDE_SECONDS
    ).alias("slide")
    block = expr(f"record_id - pmod(record_id, {_IDS_PER_BLOCK}) AS block")
    latency_aggs = count("latency_ms").alias("measured"), expr(
        f"count_if(latency_ms > {SLA_MS}) AS slow"
    )
    count_aggs = (
        count("*").alias("total_processed"),
        *detection_count_aggs(),
        *latency_aggs,
    )
    return checkpoint(records.groupBy(slide, block).agg(*count_aggs))


def _current_latency(records: DataFrame, partial_counts: DataFrame) -> DataFrame:
    """Compute statistics for the latest latencies, rescanning only the log blocks that contain them."""
    block_counts = (
        partial_counts.filter("measured > 0").groupBy("block").agg(F.sum("measured"))
    )
    min_record_id = sample_count = 0
    for min_record_id, block_samples in block_counts.orderBy(desc("block")).take(
        HISTORY_SIZE
    ):
        if (sample_count := sample_count + block_samples) >= HISTORY_SIZE:
            break
    latest_records = records.filter(
        f"latency_ms IS NOT NULL AND record_id >= {min_record_id}"
    ).orderBy(desc("record_id"))
    history_expr = (
        "sort_array(collect_list(struct(record_id, latency_ms))).latency_ms AS history"
    )
    return (
        latest_records.limit(HISTORY_SIZE)
        .selectExpr(history_expr)
        .select(*history_statistics("history"))
        .fillna(0.0)
    )


def _latest_closed_window(partial_counts: DataFrame) -> DataFrame:
    """Compute the latest closed trend window from the last few slides, without building every window."""
    slide_seconds = windows.TREND_SLIDE_SECONDS
    slides_per_window = windows.TREND_SECONDS // slide_seconds
    slide_totals = (
        partial_counts.filter("slide IS NOT NULL")
        .groupBy("slide")
        .agg(expr(f"sum({windows.DETECTION_COUNT_EXPR}) AS total"))
    )
    latest_slides = slide_totals.orderBy(desc("slide")).limit(slides_per_window + 1)
    return (
        latest_slides.selectExpr("slide", "total", "max(slide) OVER () AS running")
        .filter("slide < running")
        .selectExpr(
            "*",
            f"least(running, max(slide) OVER () + {slides_per_window}) AS end_slide",
        )
        .filter(f"slide >= end_slide - {slides_per_window}")
        .selectExpr(
            f"timestamp_seconds(max(end_slide) * {slide_seconds}) AS window_end",
            "sum(total) AS window_total",
        )
    )


def metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics in one row: totals and rates, current latency, and the latest trend window."""
    records = read_table(spark, data_dir, "classified_posts")
    partial_counts = _aggregate_by_slide_and_block(records)
    count_cols = (
        "total_processed",
        "hate_count",
        "terruco_count",
        "discrimination_count",
        "slow",
    )
    totals = windows.with_toxic_rates(
        partial_counts.select(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols)
        )
    )
    return totals.select(
        "*",
        _current_latency(records, partial_counts)
        .select(struct("*"))
        .scalar()
        .alias("latency"),
        _latest_closed_window(partial_counts)
        .select(struct("*"))
        .scalar()
        .alias("trend"),
    ).selectExpr(
        "* EXCEPT (slow, latency, trend)",
        "latency.avg_latency_ms",
        "latency.p95_latency_ms",
        f"slow - int(latency.last_latency_ms > {SLA_MS}) AS sla_violations",
        "trend.*",
    )


def topic_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts for each of the dashboard's eight topics, with 0 for topics that have none."""
    posts = repartition_if_small(
        read_table(spark, data_dir, "raw_posts").select("msg_id", "text"), "msg_id"
    )
    tagged = with_topics(posts, load_lexicon(spark, data_dir))
    return boards.topic_board(
        tagged.selectExpr("explode_outer(topics) AS topic", "1 AS posts")
    )


def alert_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest burst alerts and the ten latest SLA alerts."""
    burst_alerts = windows.burst_alerts(
        windows.with_valid_timestamp(read_table(spark, data_dir, "classified_posts"))
    )
    latency_alerts = sla_alerts(
        message_latencies(
            repartition_if_small(
                read_table(spark, data_dir, "raw_messages"), "message_id"
            )
        )
    )
    return boards.build_alert_board(burst_alerts, latency_alerts)


def _per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.count_per_second(
        windows.with_valid_timestamp(read_table(spark, data_dir, "classified_posts"))
    )


def timeline_series(
    spark: SparkSession, data_dir: str, look_backs: Sequence[int] = LOOK_BACKS
) -> DataFrame:
    """Return the live chart's gap-filled detection rates, up to the latest classified post."""
    return compute_rate_series(_per_second(spark, data_dir), look_backs)


def timeline_trend(
    spark: SparkSession, data_dir: str, look_backs: Sequence[int] = LOOK_BACKS
) -> DataFrame:
    """Return the trend of each detection type within the live chart, and the current rate."""
    return rate_trends(_per_second(spark, data_dir), look_backs)
