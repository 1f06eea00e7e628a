"""Windowed aggregations on the classified stream: sliding trends, peak detection and toxic burst alerts.

Trends and bursts count every record, however late it arrives. A window is therefore republished on
every update, keyed by its end time, and the latest message for a key holds its current counts.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, unix_seconds, window

from atalaya.concurrency import run_concurrently
from atalaya.functions.records import format_timestamp, to_json_line
from atalaya.operators import windows
from atalaya.sources.tables import stream_table
from atalaya.sources.topics import (
    BURST_ALERTS,
    EVENT_TIME_METRICS,
    TREND_METRICS,
    as_messages,
    read_payloads,
)
from atalaya.streaming.job import (
    CountingJob,
    StreamJob,
    TimeSeriesJob,
    Workspace,
    keep_newest,
)

MAX_RECENT_ALERTS = 50

TREND_WINDOW_SCHEMA = """
    window_start timestamp, window_end timestamp, hate_count bigint, terruco_count bigint,
    discrimination_count bigint, political_count bigint, total bigint"""
PEAK_SCHEMA = (
    "window_end timestamp, current_count bigint, average double, multiplier double"
)
BURST_ALERT_SCHEMA = """
    window_end timestamp, alert_type string, hate_count bigint, terruco_count bigint, total_toxic bigint,
    threshold int, window_seconds int"""
# Order matters: Spark's state store holds these aggregates by position, not by name.
_EVENT_TIME_AGGREGATES = {
    "posts": "count(*)",
    "hate_count": "count_if(is_hate_speech)",
    "terruco_count": "count_if(is_terruco)",
}
_EVENT_TIME_COUNTS_SCHEMA = ", ".join(
    f"{name} bigint" for name in _EVENT_TIME_AGGREGATES
)
EVENT_TIME_WINDOW_SCHEMA = (
    f"window_start timestamp, window_end timestamp, {_EVENT_TIME_COUNTS_SCHEMA}"
)


class WindowJob(StreamJob):
    """Base class for jobs that publish their windows as JSON to a single topic."""

    topic: str

    def publish(self, windows_df: DataFrame, batch_id: int) -> None:
        messages = as_messages(
            windows_df,
            self.topic,
            key=format_timestamp("window_end"),
            payload=to_json_line("*"),
            sequence=unix_seconds("window_end"),
            sent_at=col("window_end"),
        )
        self.topics.publish(messages, self.batch_name(batch_id))


class TrendCounter(WindowJob, TimeSeriesJob):
    """Counts detections in one-minute sliding windows and flags peaks above the moving average."""

    name = "trend_counter"
    topic = TREND_METRICS
    schema = TREND_WINDOW_SCHEMA
    period = ("window_start", "window_end")

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.windows = self.table
        self.peaks = workspace.daily_table("trend_peaks", PEAK_SCHEMA, "window_end")
        self.newest_window = workspace.table(
            "newest_trend_window", TREND_WINDOW_SCHEMA, ["window_end"]
        )
        self.newest_peak = workspace.table("newest_trend_peak", PEAK_SCHEMA)

    def count(self, records: DataFrame) -> DataFrame:
        return windows.trend_windows(windows.with_valid_timestamp(records))

    def follow_up(
        self,
        increments: DataFrame,
        days: Sequence[str],
        new_days: set[str],
        batch_id: int,
    ) -> None:
        run_concurrently(
            self.workspace.spark,
            partial(
                self.publish,
                self._changed(increments, set(days) - new_days, new_days),
                batch_id,
            ),
            partial(
                keep_newest,
                self.newest_window,
                self.windows.read(days[-1:]),
                batch_id,
                [desc("window_end")],
                1,
            ),
            partial(self._update_peaks, increments.select(*self.period), days),
        )

    def _changed(
        self, increments: DataFrame, existing_days: set[str], new_days: set[str]
    ) -> DataFrame:
        """Return current counts for the windows a batch updated, including every window in a new day partition."""
        if not existing_days:
            return increments
        # Read new days from the table: a second reference to ``increments`` in one plan would miss Spark's cache.
        existing_day_increments = increments.filter(
            self.windows.day.isin(*existing_days)
        )
        merged = self.windows.read(existing_days).join(
            existing_day_increments, list(self.period), "left_semi"
        )
        return merged.unionByName(self.windows.read(new_days))

    def _update_peaks(self, updated_windows: DataFrame, days: Sequence[str]) -> None:
        """Recompute peaks around the updated windows, since a late record can create or invalidate a peak.

        A peak depends on the eleven preceding windows. Every day partition has at least one window, so
        an update affects at most the next eleven partitions.
        """
        lookback = windows.PEAK_HISTORY_WINDOWS - 1
        stored_days = self.windows.days()
        day_indices = [index for index, day in enumerate(stored_days) if day in days]
        affected_days = {
            day
            for index in day_indices
            for day in stored_days[index : index + lookback + 1]
        }
        lookback_days = {
            day
            for index in day_indices
            for day in stored_days[max(index - lookback, 0) : index]
        }
        first_update = updated_windows.selectExpr("min(window_end) AS window_end")
        cutoff_seconds, cutoff_day = first_update.select(
            unix_seconds("window_end"), self.windows.day
        ).first()
        since_cutoff = expr(f"window_end >= timestamp_seconds({cutoff_seconds})")

        days_to_read = affected_days | lookback_days
        before = self.windows.read(day for day in days_to_read if day <= cutoff_day)
        after = self.windows.read(
            day for day in days_to_read if day > cutoff_day or day in affected_days
        )
        lookback_windows = (
            before.filter(~since_cutoff).orderBy(desc("window_end")).limit(lookback)
        )
        recomputed_peaks = windows.peaks(
            after.filter(since_cutoff).unionByName(lookback_windows)
        )
        recomputed_peaks = recomputed_peaks.filter(
            since_cutoff & self.peaks.day.isin(*affected_days)
        )
        unchanged_peaks = self.peaks.read(days[:1]).filter(~since_cutoff)
        self.peaks.rewrite(
            affected_days, self.by_day(unchanged_peaks.unionByName(recomputed_peaks))
        )
        self.newest_peak.replace(
            self.peaks.read(self.peaks.days()[-1:]).orderBy(desc("window_end")).limit(1)
        )


class BurstAlerts(WindowJob, CountingJob):
    """Alerts as soon as a 30-second window contains a burst of toxic posts, and tracks the 50 latest alerts."""

    name = "burst_alerts"
    topic = BURST_ALERTS

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.alerts = workspace.table(
            "burst_alerts", BURST_ALERT_SCHEMA, ["window_end"]
        )
        self.newest = workspace.table(
            "newest_burst_alerts", f"{BURST_ALERT_SCHEMA}, recency int", ["window_end"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return windows.burst_alerts(windows.with_valid_timestamp(stream))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.fan_out(batch, batch_id, self.publish, self._store, self._keep_newest)

    def _store(self, updated_alerts: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(updated_alerts)

    def _keep_newest(self, updated_alerts: DataFrame, batch_id: int) -> None:
        keep_newest(
            self.newest,
            updated_alerts,
            batch_id,
            [desc("window_end")],
            MAX_RECENT_ALERTS,
        )


class EventTimeTrends(WindowJob, CountingJob):
    """Counts posts in sliding event-time windows, using a watermark on ``sent_at`` to bound state.

    A window is published once, when a post sent five seconds after its end has been seen, and is
    then evicted from state. Late posts for that window are dropped.
    """

    name = "event_time_trends"
    output_mode = "append"
    topic = EVENT_TIME_METRICS
    columns = ("sent_at", "is_hate_speech", "is_terruco")

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            windows.with_valid_timestamp(stream, "sent_at")
            .withWatermark("sent_at", f"{windows.WATERMARK_DELAY_SECONDS} seconds")
            .groupBy(
                window(
                    "sent_at",
                    f"{windows.TREND_SECONDS} seconds",
                    f"{windows.TREND_SLIDE_SECONDS} seconds",
                )
            )
            .agg(
                *(
                    expr(aggregate).alias(name)
                    for name, aggregate in _EVENT_TIME_AGGREGATES.items()
                )
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "* EXCEPT (window)",
            )
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.publish(batch, batch_id)

    def closed_windows(self) -> DataFrame:
        return read_payloads(self.topics, self.topic, EVENT_TIME_WINDOW_SCHEMA)

    def open_windows(self) -> DataFrame:
        """Read the open windows and their partial counts from the checkpoint's state store."""
        state = self.workspace.spark.read.format("statestore").load(
            str(self.checkpoint)
        )
        counts = state.selectExpr(
            "key.window",
            f"CAST(value AS struct<{_EVENT_TIME_COUNTS_SCHEMA}>) AS counts",
        )
        return counts.selectExpr(
            "window.start AS window_start", "window.end AS window_end", "counts.*"
        )


def _read_classified_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "classified_posts")


def stream_trend_counter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count hate, terruco, discriminatory and polarised posts in each non-empty one-minute sliding window."""
    return (
        TrendCounter(Workspace(spark, out_dir))
        .catch_up(_read_classified_stream(spark, data_dir))
        .windows.read()
    )


def stream_peak_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return sliding windows whose detection count exceeds both five and twice the 12-window moving average."""
    return (
        TrendCounter(Workspace(spark, out_dir))
        .catch_up(_read_classified_stream(spark, data_dir))
        .peaks.read()
    )


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one alert, with its latest counts, for each 30-second window with five or more toxic flags."""
    return (
        BurstAlerts(Workspace(spark, out_dir))
        .catch_up(_read_classified_stream(spark, data_dir))
        .alerts.read()
    )


def stream_event_time_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count posts and detections per one-minute sliding event-time window, for both closed and open windows."""
    workspace = Workspace(spark, out_dir)
    posts = workspace.in_log_order(
        data_dir, "classified_posts", EventTimeTrends.columns
    )
    job = EventTimeTrends(workspace).catch_up(posts)
    return job.closed_windows().unionByName(job.open_windows())
