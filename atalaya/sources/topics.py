"""Message topics backed by Kafka or by folders. Messages have the schema ``schemas.MESSAGE``."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    from_json,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from atalaya.filesystem import Location
from atalaya.functions.expressions import quote_sql_strings
from atalaya.schemas import MESSAGE
from atalaya.sources.ledger import CommitLog
from atalaya.sources.stores import BatchLog, append_routed
from atalaya.sources.tables import get_max_batch_bytes

RAW_TWEETS = "raw-tweets"
RAW_COMMENTS = "raw-comments"
RAW_TOPICS = (RAW_TWEETS, RAW_COMMENTS)
CLASSIFIED = "classified-hate"
REJECTED = "rejected-messages"
# Metrics and alerts have one topic per record type, so that each topic has a single schema.
TREND_METRICS = "metrics-trends"
EVENT_TIME_METRICS = "metrics-event-time"
TOPIC_METRICS = "metrics-topics"
SLA_ALERTS = "alerts-sla"
BURST_ALERTS = "alerts-bursts"

STARTING_OFFSETS = ("latest", "earliest")


def message(
    topic: Column | str,
    *,
    payload: Column,
    sequence: Column,
    sent_at: Column,
    key: Column | None = None,
    partition: Column | int = 0,
) -> Column:
    """Build a struct column that matches ``schemas.MESSAGE``.

    ``sequence``, ``sent_at`` and ``partition`` are the metadata a broker would assign. ``sequence`` orders the batch.
    """
    return struct(
        sequence.alias("message_id"),
        lit(topic).alias("topic"),
        lit(partition).alias("partition_no"),
        lit(key).cast("string").alias("msg_key"),
        payload.alias("payload"),
        sent_at.alias("received_at"),
    )


def as_messages(
    df: DataFrame, topic: Column | str, **fields: Column | int
) -> DataFrame:
    """Convert rows to messages for :meth:`Topics.publish`, passing ``fields`` to :func:`message`."""
    return df.select(message(topic, **fields).alias("message")).select("message.*")


class Topics(Protocol):
    """Interface that jobs use to publish and consume messages."""

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish each message to its topic with at-least-once delivery."""

    def read(self, *topic_names: str) -> DataFrame:
        """Read all messages currently in the topics."""

    def bookmark(self, starting_offsets: str, *topic_names: str) -> str:
        """Return the bookmark for a new consumer that starts at 'earliest' or 'latest'."""

    def stream(self, *topic_names: str, bookmark: str | None = None) -> DataFrame:
        """Read the topics as one stream of size-limited micro-batches, from ``bookmark`` or else from the beginning."""


def read_payloads(
    topics: Topics, topic_name: str, schema: str, *envelope_columns: str
) -> DataFrame:
    """Return the ``envelope_columns`` followed by the parsed JSON payload fields of a topic written by this library."""
    return topics.read(topic_name).select(
        *envelope_columns, inline(array(from_json("payload", schema)))
    )


class FolderTopics:
    """Topics stored as folders of Parquet batches. Publishing a batch is idempotent.

    The raw topics have many producers, each with its own sequence numbers. A raw batch reserves a range of
    ids after all earlier ones, and its folder name records the offset to add to its sequence numbers.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def _log(self, topic_name: str) -> BatchLog:
        return BatchLog(self.folder / topic_name, MESSAGE)

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        append_routed(messages, "topic", self.folder, batch_name, self._reserve_ids)

    def _reserve_ids(self, batch_path: Location) -> str:
        if not {f"topic={name}" for name in RAW_TOPICS} & set(batch_path.names()):
            return ""
        message_ids = batch_path.spark.read.schema("message_id bigint").parquet(
            str(batch_path / "topic=*")
        )
        min_id, max_id = message_ids.selectExpr(
            "min(message_id)", "max(message_id)"
        ).first()

        def build_reservation(previous: dict) -> dict:
            id_offset = max(previous.get("next_id", min_id) - min_id, 0)
            return {"shift": id_offset, "next_id": max_id + id_offset + 1}

        return f"shift_{CommitLog(self.folder / '_ids').append(build_reservation)['shift']}"

    def read(self, *topic_names: str) -> DataFrame:
        return self._unite({name: self._log(name).read() for name in topic_names})

    def sent_by(self, producer: str, topic_name: str) -> DataFrame:
        """Read the messages that one producer published to a topic, with their original sequence numbers."""
        log = self._log(topic_name)
        return log.read(
            [
                batch
                for batch in log.batch_names()
                if batch.rpartition("-")[0] == producer
            ]
        )

    def bookmark(self, starting_offsets: str, *topic_names: str) -> str:
        """Return a JSON list of the batches to skip."""
        existing_batches = (
            f"{name}/{batch}"
            for name in topic_names
            for batch in self._log(name).batch_names()
        )
        return json.dumps(
            list(existing_batches) if starting_offsets == "latest" else []
        )

    def stream(self, *topic_names: str, bookmark: str | None = None) -> DataFrame:
        streams = {name: self._log(name).stream() for name in topic_names}
        if skipped_batches := json.loads(bookmark or "[]"):
            batch_expr = "regexp_extract(_metadata.file_path, '([^/]+/[^/]+)(/shift_[^/]+)?/[^/]+$', 1)"
            is_new = (
                f"{batch_expr} NOT IN ({', '.join(quote_sql_strings(skipped_batches))})"
            )
            streams = {
                name: messages.filter(is_new) for name, messages in streams.items()
            }
        return self._unite(streams)

    def _unite(self, messages_by_topic: Mapping[str, DataFrame]) -> DataFrame:
        def with_topic_and_global_id(topic_name: str, messages: DataFrame) -> DataFrame:
            if topic_name in RAW_TOPICS and (self.folder / topic_name).exists():
                folder_expr = "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
                id_offset = expr(
                    f"zeroifnull(try_cast(substring_index({folder_expr}, 'shift_', -1) AS bigint))"
                )
                messages = messages.withColumn(
                    "message_id", col("message_id") + id_offset
                )
            return messages.withColumn("topic", lit(topic_name))

        return reduce(
            DataFrame.unionByName,
            (with_topic_and_global_id(*item) for item in messages_by_topic.items()),
        )


class KafkaTopics:
    """Topics on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

    MAX_PARTITIONS = 4096
    # The Kafka source limits a micro-batch by record count, so the byte limit is divided by this estimate.
    TYPICAL_MESSAGE_BYTES = 1024

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        self.to_records(messages).write.format("kafka").options(**self.options).save()

    def read(self, *topic_names: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.options, subscribe=",".join(topic_names)
        )
        return self.from_records(
            reader.options(startingOffsets="earliest", endingOffsets="latest").load(),
            topic_names,
        )

    def bookmark(self, starting_offsets: str, *topic_names: str) -> str:
        """Return ``starting_offsets`` unchanged. Offsets are resolved and checkpointed when a query first starts."""
        return starting_offsets

    def stream(self, *topic_names: str, bookmark: str | None = None) -> DataFrame:
        max_offsets = max(
            1, get_max_batch_bytes(self.spark) // self.TYPICAL_MESSAGE_BYTES
        )
        options = {
            "startingOffsets": bookmark or "earliest",
            "maxOffsetsPerTrigger": max_offsets,
            **self.options,
        }
        reader = self.spark.readStream.format("kafka").options(
            **options, subscribe=",".join(topic_names)
        )
        return self.from_records(reader.load(), topic_names)

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Select the columns that Spark's Kafka sink expects."""
        return messages.selectExpr("topic", "msg_key AS key", "payload AS value")

    @classmethod
    def from_records(cls, records: DataFrame, topic_names: Sequence[str]) -> DataFrame:
        """Convert Kafka records to messages. Ids are unique across ``topic_names`` and increase within a partition."""
        overflow_error = raise_error(
            f"message ids have room for {cls.MAX_PARTITIONS} partitions of a topic"
        )
        partition = when(
            col("partition") < cls.MAX_PARTITIONS, col("partition")
        ).otherwise(overflow_error)
        global_partition = (
            array_position(lit(sorted(topic_names)), col("topic")) - 1
        ) * cls.MAX_PARTITIONS + partition
        return as_messages(
            records,
            col("topic"),
            payload=col("value").cast("string"),
            sequence=col("offset") * (len(topic_names) * cls.MAX_PARTITIONS)
            + global_partition,
            sent_at=col("timestamp"),
            key=col("key"),
            partition=col("partition"),
        )
