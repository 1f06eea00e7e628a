"""Streaming jobs that maintain the dashboard's counters and live feed from classified posts.

Every record is counted, however late it arrives. Totals are kept in Spark's state store and upserted into
a serving table. Time series are accumulated in a table partitioned by day.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, timestamp_micros, window

from atalaya.functions.text import fill_unknown
from atalaya.functions.times import MINUTE, period_start, add_seconds
from atalaya.functions.verdicts import is_toxic
from atalaya.operators import windows
from atalaya.sources.tables import stream_table
from atalaya.streaming.job import (
    CountingJob,
    StreamJob,
    TimeSeriesJob,
    Workspace,
    keep_newest,
)

FEED_LENGTH = 100
FEED_DISPLAY_LIMIT = 20
FEED_ENTRY = """
    record_id bigint, text_preview string, toxicity_score double, discrimination_types array<string>,
    is_terruco boolean, source string, origin string, processed_at string, recency int"""

# Time to live for each kind of entry, measured from its last update.
TTL_SECONDS = {"second": 400, "minute": 120, "latest_alert": 300}


def expires_at(kind_column: str) -> Column:
    """Return ``updated_at`` plus the TTL for the kind in ``kind_column``, or null for kinds that never expire."""
    ttl_cases = " ".join(
        f"WHEN '{kind}' THEN {seconds}" for kind, seconds in TTL_SECONDS.items()
    )
    return add_seconds("updated_at", expr(f"CASE {kind_column} {ttl_cases} END"))


def feed_entries(records: DataFrame) -> DataFrame:
    """Filter to toxic records and select the live feed's columns."""
    verdict_columns = "toxicity_score", "discrimination_types", "is_terruco"
    return records.filter(is_toxic()).select(
        "record_id",
        "text_preview",
        *verdict_columns,
        "source",
        "origin",
        "processed_at",
    )


class ServingAggregationJob(CountingJob):
    """A streaming aggregation that upserts its results into a serving table named after the job."""

    schema: str
    key: tuple[str, ...] = ()

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.table = workspace.table(self.name, self.schema, self.key)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)


class RunningTotals(ServingAggregationJob):
    """Maintains the all-time totals in a single row."""

    name = "running_totals"
    output_mode = "complete"
    schema = """
        total_processed bigint, hate_count bigint, terruco_count bigint, discrimination_count bigint,
        hate_rate double, terruco_rate double"""

    def transform(self, stream: DataFrame) -> DataFrame:
        return windows.running_totals(stream)


class SourceVolume(ServingAggregationJob):
    """Counts posts per platform and per origin dataset."""

    name = "source_volume"
    schema = "dimension string, name string, posts bigint"
    key = ("dimension", "name")

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.withColumn("source", fill_unknown("source"))
            .selectExpr(
                "stack(2, 'source', source, 'origin', origin) AS (dimension, name)"
            )
            .filter("name != ''")
            .groupBy(*self.key)
            .agg(F.count("*").alias("posts"))
        )


class ThroughputPerMinute(TimeSeriesJob):
    """Counts posts per minute of processing time."""

    name = "throughput_per_minute"
    schema = "minute_start timestamp, posts bigint"
    period = ("minute_start",)

    def count(self, records: DataFrame) -> DataFrame:
        by_minute = windows.with_valid_timestamp(records).groupBy(
            period_start("processed_at", MINUTE).alias("minute_start")
        )
        return by_minute.agg(F.count("*").alias("posts"))


class RatePerSecond(TimeSeriesJob):
    """Counts posts and detections per second of processing time."""

    name = "rate_per_second"
    schema = "second_start timestamp, " + ", ".join(
        f"{series} bigint" for series in windows.RATE_SERIES
    )
    period = ("second_start",)

    def count(self, records: DataFrame) -> DataFrame:
        return windows.count_per_second(windows.with_valid_timestamp(records))


class ExpiringCounters(ServingAggregationJob):
    """Maintains per-second and per-minute counters and the latest alert, evicting each when its TTL expires.

    The latest record's timestamp is used as the current time. Per-second counters have the longest TTL, so the
    per-minute counters and the alert can be derived from them, and a watermark of that TTL bounds Spark's state.
    """

    name = "expiring_counters"
    schema = """
        kind string, bucket_start timestamp, amount bigint, updated_at timestamp, expires_at timestamp, toxic bigint"""

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            windows.with_valid_timestamp(stream)
            .withWatermark("processed_at", f"{TTL_SECONDS['second']} seconds")
            .groupBy(window("processed_at", "1 second"))
            .agg(
                F.count("*").alias("amount"),
                F.max("processed_at").alias("updated_at"),
                expr("count_if(is_hate_speech) + count_if(is_terruco) AS toxic"),
            )
            .selectExpr(
                "'second' AS kind",
                "window.start AS bucket_start",
                "amount",
                "updated_at",
                "toxic",
            )
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.fan_out(batch, batch_id, self._refresh)

    def _refresh(self, updates: DataFrame, batch_id: int) -> None:
        combined = (
            self.table.read()
            .filter("kind = 'second'")
            .drop("expires_at")
            .unionByName(updates)
        )
        now = timestamp_micros(
            lit(combined.selectExpr("unix_micros(max(updated_at))").first()[0])
        )
        # Counts only increase, so the larger of the stored and incoming values is the current one.
        max_aggs = (
            F.max(column).alias(column) for column in ("amount", "updated_at", "toxic")
        )
        second_counts = (
            combined.filter(expires_at("kind") > now)
            .groupBy("kind", "bucket_start")
            .agg(*max_aggs)
        )
        minute_counts = second_counts.groupBy(
            period_start("bucket_start", MINUTE).alias("bucket_start")
        ).agg(
            lit("minute").alias("kind"),
            F.sum("amount").alias("amount"),
            F.max("updated_at").alias("updated_at"),
        )
        latest_alert = (
            second_counts.groupBy(
                period_start("bucket_start", windows.BURST_SECONDS).alias(
                    "bucket_start"
                )
            )
            .agg(lit("latest_alert").alias("kind"), F.sum("toxic").alias("amount"))
            .withColumn(
                "updated_at", add_seconds("bucket_start", windows.BURST_SECONDS)
            )
            .filter(
                (col("amount") >= windows.BURST_THRESHOLD) & (col("updated_at") <= now)
            )
            .orderBy(desc("bucket_start"))
            .limit(1)
        )
        entries = second_counts.unionByName(
            minute_counts.unionByName(latest_alert), allowMissingColumns=True
        )
        self.table.replace(
            entries.withColumn("expires_at", expires_at("kind")).filter(
                col("expires_at") > now
            )
        )


class LiveFeed(StreamJob):
    """Maintains a feed of the 100 latest toxic posts."""

    name = "live_feed"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.table = workspace.table(self.name, FEED_ENTRY)

    def transform(self, stream: DataFrame) -> DataFrame:
        return feed_entries(stream)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        keep_newest(self.table, batch, batch_id, [desc("record_id")], FEED_LENGTH)


def _served(
    job_cls: type[ServingAggregationJob | TimeSeriesJob | LiveFeed],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
) -> DataFrame:
    return (
        job_cls(Workspace(spark, out_dir))
        .catch_up(stream_table(spark, data_dir, "classified_posts"))
        .table.read()
    )


def stream_running_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the all-time detection counts and rates as a single row."""
    return _served(RunningTotals, spark, data_dir, out_dir)


def stream_source_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return post counts per platform, and per origin dataset for the posts that have one."""
    return _served(SourceVolume, spark, data_dir, out_dir)


def stream_throughput_per_minute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the number of posts classified in each minute."""
    return _served(ThroughputPerMinute, spark, data_dir, out_dir)


def stream_rate_per_second(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return per-second detection counts by type for the live chart."""
    return _served(RatePerSecond, spark, data_dir, out_dir)


def stream_counter_expiry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the per-second and per-minute counters and the latest alert, excluding expired entries."""
    return _served(ExpiringCounters, spark, data_dir, out_dir).drop("toxic")


def stream_live_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the 100 latest toxic posts; ``shown`` flags the 20 that the dashboard displays."""
    return _served(LiveFeed, spark, data_dir, out_dir).selectExpr(
        "record_id",
        "recency AS feed_position",
        f"recency <= {FEED_DISPLAY_LIMIT} AS shown",
        "* EXCEPT (record_id, recency)",
    )
