"""The dashboard's headline metrics: the latest latency, trend window and peak, each shown until its TTL expires."""

from datetime import datetime, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)

from atalaya.operators.latency import with_rolling_statistics, with_running_violations
from atalaya.sources.daily_table import DailyTable
from atalaya.sources.tables import load_lexicon, stream_table
from atalaya.streaming.job import Workspace, Writer
from atalaya.streaming.latency import LatencyMonitor
from atalaya.streaming.suite import MonitoringSuite

# How long each metric is shown after its last update.
FRESHNESS_TTL_SECONDS = {"latency": 60, "trend": 120, "peak": 300}

# Each metric is a struct whose first field is its update time, so max() returns the latest one.
_LATENCY = "struct(received_at AS at, message_id, topic, partition_no, avg_latency_ms, p95_latency_ms, sla_violations)"
_TREND = "struct(window_end AS at, total)"
_PEAK = "struct(window_end AS at, current_count)"
_HEADLINE_COLUMNS = (
    "latency.topic",
    "latency.partition_no",
    *(
        f"zeroifnull(latency.{name}) AS {name}"
        for name in ("avg_latency_ms", "p95_latency_ms", "sla_violations")
    ),
    "trend.at AS window_end",
    "trend.total AS window_total",
    "peak.at AS peak_end",
    "peak.current_count AS peak_total",
)


def _build_metric_updates(
    latencies: DataFrame, windows: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Return one row per metric update, with its validity interval ``[since, until)`` in epoch microseconds."""
    metrics = {
        "latency": (latencies, _LATENCY),
        "trend": (windows, _TREND),
        "peak": (peaks, _PEAK),
    }
    updates = (
        df.selectExpr(f"{metric_expr} AS {name}")
        .selectExpr(name, f"unix_micros({name}.at) AS since")
        .selectExpr("*", f"since + {FRESHNESS_TTL_SECONDS[name]} * 1000000L AS until")
        for name, (df, metric_expr) in metrics.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), updates)


def current_headline(suite: MonitoringSuite, now: datetime) -> DataFrame:
    """Return one row of the metrics that are fresh at ``now``. Stale latency stats are 0; other stale values are null."""
    now = now.astimezone(timezone.utc)

    def read_recent(table: DailyTable) -> DataFrame:
        return table.read(
            {
                str(now.date()),
                str(
                    (
                        now - timedelta(seconds=max(FRESHNESS_TTL_SECONDS.values()))
                    ).date()
                ),
            }
        )

    latencies = suite.latency.table.read().select("*", "updated.*")
    updates = _build_metric_updates(
        latencies, read_recent(suite.trends.windows), read_recent(suite.trends.peaks)
    )
    now_micros = unix_micros(lit(now))
    fresh = updates.where((col("since") <= now_micros) & (now_micros < col("until")))
    return fresh.select(
        *(F.max(name).alias(name) for name in FRESHNESS_TTL_SECONDS)
    ).selectExpr(*_HEADLINE_COLUMNS)


def _rolling_latency_stats(keyed_latencies: DataFrame) -> DataFrame:
    """Compute rolling latency statistics per topic partition (``lane``) at each message with an id, using one ordering."""
    with_counts = with_running_violations(keyed_latencies, "lane", "message_id")
    # Pandas would receive timestamps in local time, which is ambiguous when DST ends, so pass epoch microseconds.
    passthrough_columns = (
        "topic",
        "partition_no",
        "sla_violations",
        unix_micros("received_at").alias("received_at"),
    )
    stats = with_rolling_statistics(
        with_counts,
        "lane",
        "message_id",
        position=col("processed") - 1,
        carried=passthrough_columns,
    )
    # Messages with the same id all use the mean and p95 of the one with the highest mean.
    max_stats = expr(
        "max(struct(avg_latency_ms, p95_latency_ms)) OVER (PARTITION BY message_id)"
    )
    return (
        stats.where("message_id IS NOT NULL")
        .withColumns(
            {"received_at": timestamp_micros("received_at"), "highest": max_stats}
        )
        .selectExpr(
            "message_id",
            "topic",
            "partition_no",
            "received_at",
            "highest.*",
            "sla_violations",
        )
    )


def headline_history(
    latencies: DataFrame, windows: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Return the headline ``as_of`` each minute boundary that has a fresh metric, given every message's latency."""
    keyed_latencies = latencies.withColumn(
        "lane", to_json(struct("topic", "partition_no"))
    )
    minutes_expr = "sequence(since - pmod(since, 60000000), until - 1, 60000000)"
    exploded = _build_metric_updates(
        _rolling_latency_stats(keyed_latencies), windows, peaks
    ).selectExpr("*", f"explode({minutes_expr}) AS minute")
    latest = (
        exploded.where("minute >= since")
        .groupBy("minute")
        .agg(*(F.max(name).alias(name) for name in FRESHNESS_TTL_SECONDS))
    )
    return latest.selectExpr("timestamp_micros(minute) AS as_of", *_HEADLINE_COLUMNS)


class RecordingLatencyMonitor(LatencyMonitor):
    """A latency monitor that also logs every message's latency, so point-in-time statistics can be recomputed."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.log = workspace.log(
            "latencies",
            "message_id bigint, topic string, partition_no int, received_at timestamp, latency_ms double",
        )

    def _writers(self) -> list[Writer]:
        return [*super()._writers(), self._record]

    def _record(self, latencies: DataFrame, batch_id: int) -> None:
        self.log.append(latencies.drop("post_id"), self.batch_name(batch_id))


def stream_headline_expiry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the five streaming jobs and return the per-minute history of the headline metrics."""
    workspace = Workspace(spark, out_dir)
    suite = MonitoringSuite(workspace, load_lexicon(spark, data_dir))
    suite.latency = RecordingLatencyMonitor(workspace)
    suite.run(stream_table(spark, data_dir, "raw_messages"))
    return headline_history(
        suite.latency.log.read(), suite.trends.windows.read(), suite.trends.peaks.read()
    )
