"""Producer-to-broker latency metrics and late arrival detection for posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from atalaya.functions.text import fill_unknown
from atalaya.functions.times import (
    HOUR,
    delivery_latency_ms,
    latency_ms,
    parse_timestamp,
    period_start,
    add_seconds,
)
from atalaya.operators.latency import with_rolling_statistics, with_running_violations
from atalaya.operators.ordering import with_preceding_max
from atalaya.operators.windows import WATERMARK_DELAY_SECONDS, with_valid_timestamp
from atalaya.sources.tables import read_table

# Limits the rank error of approximate quantiles to 0.1% of a group's rows.
_QUANTILE_ACCURACY = 1000


def _load_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts").select(
        "msg_id",
        fill_unknown("source").alias("source"),
        delivery_latency_ms("sent_at", "received_at").alias("latency_ms"),
    )


def post_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's event time in epoch milliseconds and its latency; both are 0 if ``sent_at`` is invalid."""
    posts = read_table(spark, data_dir, "raw_posts").withColumn(
        "sent_at", parse_timestamp("sent_at")
    )
    return posts.select(
        "msg_id",
        expr("sent_at IS NOT NULL AS has_event_time"),
        expr("coalesce(unix_millis(sent_at), 0) AS event_ms"),
        zeroifnull(latency_ms("sent_at", "received_at"))
        .cast("double")
        .alias("latency_ms"),
    )


def rolling_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and exact p95 latency over the last 1,000 posts per source."""
    return with_rolling_statistics(_load_latencies(spark, data_dir), "source", "msg_id")


def sla_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each post, compute the count and rate of earlier SLA violations from the same source."""
    return with_running_violations(_load_latencies(spark, data_dir), "source", "msg_id")


def late_arrivals(
    spark: SparkSession, data_dir: str, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Return posts more than ``delay_seconds`` behind the maximum event time seen before they arrived."""
    posts = read_table(spark, data_dir, "raw_posts").select(
        "msg_id", "post_id", "source", parse_timestamp("sent_at").alias("event_time")
    )
    return (
        with_preceding_max(
            posts,
            [],
            "msg_id",
            {"watermark": add_seconds("event_time", -delay_seconds)},
        )
        .filter("event_time < watermark")
        .selectExpr(
            "*",
            "(unix_micros(watermark) - unix_micros(event_time)) div 1000 AS behind_ms",
        )
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per source and UTC hour, using sketches that merge before the shuffle."""
    return (
        with_valid_timestamp(read_table(spark, data_dir, "raw_posts"), "sent_at")
        .withColumn("latency", latency_ms("sent_at", "received_at").cast("double"))
        .groupBy(
            fill_unknown("source").alias("source"),
            period_start("received_at", HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("posts"),
            F.max("latency").alias("max_ms"),
            expr(
                f"percentile_approx(latency, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            "* EXCEPT (found)",
            "found[0] AS p50_ms",
            "found[1] AS p95_ms",
            "found[2] AS p99_ms",
        )
    )
