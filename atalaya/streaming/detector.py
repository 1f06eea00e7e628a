"""Streaming hate detector that classifies each raw post on arrival and writes it to all sinks."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial, reduce
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, desc, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from atalaya.concurrency import repeating, run_concurrently
from atalaya.functions.records import format_timestamp, to_json_line
from atalaya.functions.text import empty_to_null, fill_unknown
from atalaya.functions.times import MINUTE, delivery_latency_ms, period_start, utc_date
from atalaya.functions.verdicts import (
    DEFAULT_RULES,
    ClassifierRules,
    detection_count_aggs,
    toxic_count_aggs,
)
from atalaya.operators.classify import FLAT_VERDICT_COLUMNS, classify
from atalaya.operators.groups import first_per_key
from atalaya.operators.layout import repartition_if_small
from atalaya.operators.matching import Lexicon
from atalaya.operators.windows import RATE_SERIES
from atalaya.schemas import VERDICTS
from atalaya.sources.classified import ARCHIVE_FOLDER
from atalaya.sources.posts import rejected_message, with_decoded_post
from atalaya.sources.stores import StoredTable
from atalaya.sources.tables import load_lexicon, stream_table
from atalaya.sources.topics import CLASSIFIED, REJECTED, message, read_payloads
from atalaya.streaming.counters import FEED_ENTRY, FEED_LENGTH, expires_at, feed_entries
from atalaya.streaming.job import StreamJob, Workspace, cached, keep_newest

logger = logging.getLogger(__name__)

SERVING_PAUSE_SECONDS = 2.0

_DEFAULT_EMPTY_FIELDS = ("post_id", "origin", "author", "text", "timestamp")
_PAYLOAD_SCHEMA = ", ".join(
    f"{field} string" for field in ("source", *_DEFAULT_EMPTY_FIELDS)
)

# Serialized as JSON, this matches schemas.CLASSIFIED_RECORD plus the fields that identify the raw message.
DETECTED_POST = f"""
    message_id bigint, topic string, partition_no int, post_id string, source string, origin string, author string,
    text string, text_preview string, {VERDICTS}, timestamp string, processed_at timestamp, latency_ms double"""

# The scopes are 'all', 'source' and 'origin' (both keyed by name), 'partition' (by topic name and partition_no),
# and 'minute' and 'second' (both by bucket_start).
_COUNTER_KEY = ("scope", "name", "partition_no", "bucket_start")
COUNTER = f"""
    scope string, name string, partition_no int, bucket_start timestamp,
    {", ".join(f"{series} bigint" for series in RATE_SERIES)}, updated_at timestamp"""

DAILY_REPORT = """
    report_date date, source string, total bigint, hate_count bigint, terruco_count bigint, review_count bigint,
    avg_toxicity double"""

_Update = Callable[[StoredTable, DataFrame, int], None]


class HateDetector(StreamJob):
    """Classifies raw messages and writes to the classified topic, the archive, the counters and the live feed.

    Malformed messages go to a dead-letter topic. ``processed_at`` is a message's arrival time at the broker,
    so replays are deterministic; with ``wall_clock`` it is the micro-batch timestamp.

    When the detector runs continuously, the counters and the feed are updated asynchronously from the archive,
    so they never block messages. They also catch up with the archive whenever the detector stops.
    """

    name = "hate_detector"

    def __init__(
        self,
        workspace: Workspace,
        lexicon: Lexicon,
        rules: ClassifierRules = DEFAULT_RULES,
        wall_clock: bool = False,
    ):
        super().__init__(workspace)
        self.lexicon = lexicon
        self.rules = rules
        self.clock = "current_timestamp()" if wall_clock else "received_at"
        self.archive = workspace.log(ARCHIVE_FOLDER, DETECTED_POST, "json")
        self.counters = workspace.table("detector_counters", COUNTER)
        self.feed = workspace.table("detector_feed", FEED_ENTRY)

    @contextmanager
    def running(self, stream: DataFrame) -> Iterator[StreamingQuery]:
        background_refresh = repeating(
            self.workspace.spark, self.serve_archived, SERVING_PAUSE_SECONDS
        )
        with (
            background_refresh if self.workspace.interval else nullcontext()
        ), super().running(stream) as query:
            yield query
        self.serve_archived()

    def transform(self, stream: DataFrame) -> DataFrame:
        # Small, frequent batches share one query plan. A backlog is planned per batch so it can be repartitioned first.
        return self._classify(stream) if self.workspace.interval else stream

    def query_settings(self) -> dict[str, str]:
        # A continuously running detector never shuffles, so AQE would only add a separate job to materialize the cache.
        return super().query_settings() | (
            {"spark.sql.adaptive.enabled": "false"} if self.workspace.interval else {}
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        classified = (
            batch
            if self.workspace.interval
            else self._classify(repartition_if_small(batch, "message_id"))
        )
        with cached(classified):
            records = classified.filter(f"message.topic = '{CLASSIFIED}'").drop(
                "message"
            )
            publish_messages = partial(
                self.publish, classified.selectExpr("message.*"), batch_id
            )
            archive_records = partial(
                self.archive.append, records, self.batch_name(batch_id)
            )
            if self.workspace.interval:
                run_concurrently(
                    self.workspace.spark, publish_messages, archive_records
                )
            else:
                # Publish first to materialize the cache. Concurrent writes would classify the same partition
                # on several executors.
                publish_messages()
                serving_tasks = (
                    partial(self._serve, *sink, records, batch_id)
                    for sink in self._served()
                )
                run_concurrently(self.workspace.spark, archive_records, *serving_tasks)

    def _classify(self, messages: DataFrame) -> DataFrame:
        posts = with_decoded_post(messages, _PAYLOAD_SCHEMA).withColumn(
            "rejected", rejected_message()
        )
        posts = posts.selectExpr(
            "message_id",
            "topic",
            "partition_no",
            "coalesce(post.source, 'unknown') AS source",
            *(
                f"coalesce(post.{field}, '') AS {field}"
                for field in _DEFAULT_EMPTY_FIELDS
            ),
            f"{self.clock} AS processed_at",
            "rejected",
        )
        with_latency = posts.withColumn(
            "latency_ms", delivery_latency_ms("timestamp", "processed_at")
        )
        return (
            classify(with_latency, self.lexicon, self.rules)
            .withColumn("message", _build_output_message())
            .drop("rejected")
        )

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish classified and rejected messages to their topics in a single write."""
        self.topics.publish(messages, self.batch_name(batch_id))

    def _served(self) -> list[tuple[StoredTable, _Update]]:
        return [(self.counters, _add_to_counters), (self.feed, _add_to_feed)]

    def serve_archived(self) -> None:
        """Update the counters and the feed through the latest archived batch."""
        for sink in self._served():
            self._serve(*sink)

    def _serve(
        self,
        table: StoredTable,
        update_fn: _Update,
        records: DataFrame | None = None,
        batch_id: int = 0,
    ) -> None:
        """Apply pending archived batches and any in-flight ``records`` to a table. Errors are logged, not raised."""
        try:
            last_batch_id = table.position()
            next_batch_id = 0 if last_batch_id is None else last_batch_id + 1
            if records is None:
                batch_names = map(self.batch_name, count(next_batch_id))
                if pending := list(
                    takewhile(
                        lambda name: (self.archive.folder / name).exists(), batch_names
                    )
                ):
                    update_fn(
                        table,
                        self.archive.read(pending),
                        next_batch_id + len(pending) - 1,
                    )
            elif next_batch_id <= batch_id:
                pending = [
                    self.batch_name(pending_id)
                    for pending_id in range(next_batch_id, batch_id)
                ]
                update_fn(
                    table,
                    (
                        self.archive.read(pending).unionByName(records)
                        if pending
                        else records
                    ),
                    batch_id,
                )
        except Exception:
            logger.exception("%s wasn't updated and will catch up later", table.folder)

    def reconcile(self) -> DataFrame:
        """Count each sink's records per raw partition. ``archived``, ``published`` and ``counted`` should match."""
        group_keys = "topic", "partition_no"
        id_schema = "topic string, partition_no int, message_id bigint"
        published, rejected = (
            read_payloads(self.topics, topic, id_schema).distinct()
            for topic in (CLASSIFIED, REJECTED)
        )
        counters = (
            self.counters.read()
            .filter("scope = 'partition'")
            .withColumnRenamed("name", "topic")
        )
        outputs = (
            self.archive.read().selectExpr(*group_keys, "1L AS archived"),
            published.selectExpr(*group_keys, "1L AS published"),
            counters.selectExpr(*group_keys, "total AS counted", "hate AS hate_count"),
            rejected.selectExpr(*group_keys, "1L AS rejected"),
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), outputs
        )
        count_columns = combined.drop(*group_keys).columns
        return combined.groupBy(*group_keys).agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
        )


def _build_output_message() -> Column:
    """Build a message for the classified topic, or for the rejected topic if the input was malformed."""
    is_valid = expr("rejected IS NULL")
    record_json = to_json_line(expr("* EXCEPT (rejected)"))
    return message(
        when(is_valid, CLASSIFIED).otherwise(REJECTED),
        key=empty_to_null("post_id"),
        payload=when(is_valid, record_json).otherwise(to_json_line("rejected.*")),
        sequence=col("message_id"),
        sent_at=col("processed_at"),
    )


def _add_to_counters(counters: StoredTable, records: DataFrame, batch_id: int) -> None:
    scoped_records = records.withColumns(
        {
            "source": fill_unknown("source"),
            "minute": period_start("processed_at", MINUTE),
            "second": period_start("processed_at", 1),
        }
    ).selectExpr(
        f"""stack(6, 'all', NULL, NULL, NULL,
                     'source', source, NULL, NULL,
                     'origin', origin, NULL, NULL,
                     'partition', topic, partition_no, NULL,
                     'minute', NULL, NULL, minute,
                     'second', NULL, NULL, second) AS ({", ".join(_COUNTER_KEY)})""",
        "* EXCEPT (partition_no)",
    )
    grouped = scoped_records.filter("scope != 'origin' OR name != ''").groupBy(
        *_COUNTER_KEY
    )
    existing = counters.read()
    increments = grouped.agg(
        F.count("*"), *detection_count_aggs(), F.max("processed_at")
    )
    sum_aggs = (F.sum(series).alias(series) for series in RATE_SERIES)
    merged = (
        existing.union(increments)
        .groupBy(*_COUNTER_KEY)
        .agg(*sum_aggs, F.max("updated_at").alias("updated_at"))
    )
    now = (
        existing.select("updated_at")
        .union(records.select("processed_at"))
        .selectExpr("max(updated_at)")
        .scalar()
    )
    counters.replace(
        merged.filter(coalesce(expires_at("scope") > now, lit(True))), position=batch_id
    )


def _add_to_feed(feed: StoredTable, records: DataFrame, batch_id: int) -> None:
    formatted = records.withColumns(
        {
            "record_id": col("message_id"),
            "processed_at": format_timestamp("processed_at"),
        }
    )
    # Ids are ordered only within a broker partition, so sort by arrival time first.
    keep_newest(
        feed,
        feed_entries(formatted),
        batch_id,
        [desc("processed_at"), desc("record_id")],
        FEED_LENGTH,
    )


def _run_detector(workspace: Workspace, data_dir: str) -> DataFrame:
    detector = HateDetector(workspace, load_lexicon(workspace.spark, data_dir))
    return detector.catch_up(
        stream_table(workspace.spark, data_dir, "raw_messages")
    ).archive.read()


def stream_hate_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the detector over the raw topics and return all archived records with a flattened schema."""
    post_columns = "message_id", "post_id", "source", "origin", "author", "text"
    records = _run_detector(Workspace(spark, out_dir), data_dir)
    return records.selectExpr(
        *post_columns, *FLAT_VERDICT_COLUMNS, "processed_at", "latency_ms"
    )


def raw_to_daily_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the detector, then overwrite ``daily_report`` with its archive aggregated by UTC day and source.

    Posts are deduplicated by ``post_id``, so a redelivered post is counted once.
    """
    workspace = Workspace(spark, out_dir)
    posts = first_per_key(_run_detector(workspace, data_dir), ["post_id"], "message_id")
    daily_metrics = posts.groupBy(
        utc_date("processed_at").alias("report_date"), "source"
    ).agg(
        F.count("*").alias("total"),
        *toxic_count_aggs(),
        count_if("needs_review").alias("review_count"),
        avg("toxicity_score").alias("avg_toxicity"),
    )
    report = StoredTable(
        workspace.folder / "daily_report", DAILY_REPORT, file_format="json"
    )
    report.replace(daily_metrics)
    return report.read()
