"""Latency monitoring and SLA alerts for raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from atalaya.functions.numbers import percent
from atalaya.functions.records import to_json_line
from atalaya.operators.groups import top_per_group
from atalaya.operators.latency import (
    HISTORY_SIZE,
    SLA_MS,
    history_statistics,
    sla_alerts,
)
from atalaya.operators.layout import repartition_if_small
from atalaya.sources.posts import message_latencies
from atalaya.sources.tables import stream_table
from atalaya.sources.topics import SLA_ALERTS, as_messages, read_payloads
from atalaya.streaming.job import StreamJob, Workspace, Writer, keep_newest
from atalaya.streaming.trends import MAX_RECENT_ALERTS

SLA_ALERT_SCHEMA = "message_id bigint, alert_type string, post_id string, latency_ms double, sla_ms int, alerted_at timestamp"
LATENCY_STATISTICS_SCHEMA = """
    topic string, partition_no int, avg_latency_ms double, p95_latency_ms double, last_latency_ms double,
    processed bigint, sla_violations bigint, sla_violation_rate double"""

_PARTITION_KEYS = ("topic", "partition_no")
_PARTITION_STATE_SCHEMA = """
    history array<struct<message_id bigint, latency_ms double>>, slow bigint,
    updated struct<received_at timestamp, message_id bigint>"""


class SlaAlerts(StreamJob):
    """Publishes an alert for every raw message that violates the latency SLA, and stores the latest 50 alerts."""

    name = "sla_alerts"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.newest = workspace.table(
            f"{self.name}_newest_alerts", f"{SLA_ALERT_SCHEMA}, recency int"
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.fan_out(
            message_latencies(repartition_if_small(batch, "message_id")),
            batch_id,
            *self._writers(),
        )

    def _writers(self) -> list[Writer]:
        return [self._publish, self._keep_newest]

    def _publish(self, latencies: DataFrame, batch_id: int) -> None:
        messages = as_messages(
            sla_alerts(latencies),
            SLA_ALERTS,
            payload=to_json_line("*"),
            sequence=col("message_id"),
            sent_at=col("alerted_at"),
        )
        self.topics.publish(messages, self.batch_name(batch_id))

    def _keep_newest(self, latencies: DataFrame, batch_id: int) -> None:
        order_by = [desc("alerted_at"), desc("message_id")]
        keep_newest(
            self.newest, sla_alerts(latencies), batch_id, order_by, MAX_RECENT_ALERTS
        )

    def alerts(self) -> DataFrame:
        return read_payloads(self.topics, SLA_ALERTS, SLA_ALERT_SCHEMA)


class LatencyMonitor(SlaAlerts):
    """Publishes SLA alerts and maintains latency statistics for each partition of the raw topics.

    Each partition's row stores its last 1,000 latencies alongside its statistics, so both are committed
    atomically. Latencies are merged by message id, so batches may arrive out of order. Only each batch's
    counts and most recent latencies are shuffled.
    """

    name = "latency_monitor"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.table = workspace.table(
            "latency_statistics",
            f"{LATENCY_STATISTICS_SCHEMA}, {_PARTITION_STATE_SCHEMA}",
        )

    def _writers(self) -> list[Writer]:
        return [*super()._writers(), self._update_statistics]

    def _update_statistics(self, latencies: DataFrame, batch_id: int) -> None:
        if self.table.has_reached(batch_id):
            return
        batch_counts = latencies.groupBy(*_PARTITION_KEYS).agg(
            count("*").alias("processed"),
            expr(f"count_if(latency_ms > {SLA_MS}) AS slow"),
            expr("max(struct(received_at, message_id)) AS updated"),
        )
        latest_by_partition = top_per_group(
            latencies, _PARTITION_KEYS, [desc("message_id")], HISTORY_SIZE, "age"
        ).groupBy(*_PARTITION_KEYS)
        batch_history = latest_by_partition.agg(
            expr("collect_list(struct(message_id, latency_ms)) AS history")
        )
        merged = (
            self.table.read()
            .unionByName(batch_counts, allowMissingColumns=True)
            .unionByName(batch_history, allowMissingColumns=True)
            .groupBy(*_PARTITION_KEYS)
            .agg(
                F.sum("processed").alias("processed"),
                F.sum("slow").alias("slow"),
                F.max("updated").alias("updated"),
                expr("sort_array(flatten(collect_list(history))) AS history"),
            )
            .withColumn(
                "history",
                expr(
                    f"slice(history, -least(size(history), {HISTORY_SIZE}), {HISTORY_SIZE})"
                ),
            )
        )
        # Statistics are as of the latest message's arrival, so that message is excluded from the violation count.
        statistics = (
            merged.select("*", *history_statistics("history.latency_ms"))
            .withColumn(
                "sla_violations", expr(f"slow - int(last_latency_ms > {SLA_MS})")
            )
            .withColumn("sla_violation_rate", percent("sla_violations", "processed"))
        )
        self.table.replace(statistics, position=batch_id)

    def statistics(self) -> DataFrame:
        return self.table.read().drop("history", "slow", "updated")


def stream_sla_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return an alert for every raw message that arrived more than two seconds after it was sent."""
    return (
        SlaAlerts(Workspace(spark, out_dir))
        .catch_up(stream_table(spark, data_dir, "raw_messages"))
        .alerts()
    )


def stream_latency_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return mean latency, p95 latency and SLA violations for each raw topic partition, as of its last message."""
    monitor = LatencyMonitor(Workspace(spark, out_dir))
    return monitor.catch_up(stream_table(spark, data_dir, "raw_messages")).statistics()
