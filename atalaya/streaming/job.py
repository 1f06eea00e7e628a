"""Shared streaming infrastructure: the workspace, job lifecycle and helpers for writing to multiple sinks.

Spark replays the last micro-batch after a crash, so every write is idempotent: logs and topics
identify a batch by name, tables of absolute values are upserted, and cumulative tables record
the id of the last batch they committed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atalaya.concurrency import run_concurrently
from atalaya.filesystem import Location, resolve_output_dir
from atalaya.operators.groups import top_per_group, top_rows
from atalaya.session import temporary_defaults, temporary_settings, get_unset_defaults
from atalaya.sources.arrivals import stream_in_log_order
from atalaya.sources.daily_table import DailyTable
from atalaya.sources.stores import BatchLog, StoredTable
from atalaya.sources.topics import STARTING_OFFSETS, FolderTopics, Topics

Writer = Callable[[DataFrame, int], None]

# Hadoop's local file system already provides atomic renames and checksums. Without the native Hadoop
# library, Spark's default checkpoint file manager spawns several processes for every file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# A live micro-batch is usually a few small files. Reading them in one task also writes one file per sink.
# File sources read these settings from the session that defined them, not from the query's cloned session.
_LIVE_SETTINGS = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


class Workspace:
    """Shared storage for the checkpoints, serving tables, logs and topics of a set of streaming jobs.

    With a trigger ``interval`` such as "1 second", the jobs run until they are stopped. Without one,
    they terminate after processing all available input.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        topics: Topics | None = None,
        interval: str | None = None,
    ):
        self.spark = spark
        self.folder = resolve_output_dir(spark, out_dir)
        self.topics = topics or FolderTopics(self.folder / "topics")
        self.interval = interval

    def table(
        self, name: str, schema: str, key_cols: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.folder / "serving" / name, schema, key_cols)

    def log(self, name: str, schema: str, file_format: str = "parquet") -> BatchLog:
        return BatchLog(self.folder / name, schema, file_format)

    def daily_table(self, name: str, schema: str, timestamp_col: str) -> DailyTable:
        return DailyTable(self.folder / "serving" / name, schema, timestamp_col)

    def in_log_order(
        self, data_dir: str, table: str, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Stream a table, or just its id and ``columns``, in log order for order-sensitive jobs."""
        return stream_in_log_order(data_dir, table, self.folder / "ordered", columns)

    def follow(self, *topics: str, start: str = "latest") -> DataFrame:
        """Subscribe to ``topics`` as a single stream.

        ``start`` applies only to the first run. Later runs reuse the saved offsets, so no messages are missed.
        """
        if start not in STARTING_OFFSETS:
            raise ValueError(f"start must be one of {STARTING_OFFSETS}, not {start!r}")
        bookmark_path = self.folder / "bookmarks" / "+".join(topics)
        if not bookmark_path.exists():
            bookmark_path.write_text(self.topics.bookmark(start, *topics))
        return self.topics.stream(*topics, bookmark=bookmark_path.read_text())


class StreamJob(ABC):
    """Base class for a streaming query that resumes from its own checkpoint on restart."""

    name: str
    output_mode = "append"

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.topics = workspace.topics

    @property
    def checkpoint(self) -> Location:
        return self.workspace.folder / "checkpoints" / self.name

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, including any stateful operators."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output to the job's sinks."""

    def query_settings(self) -> dict[str, str]:
        """Return the session settings that apply only to this job's query."""
        on_local_disk = self.checkpoint.qualified().startswith("file:")
        return get_unset_defaults(
            self.workspace.spark, _LOCAL_CHECKPOINT_SETTINGS if on_local_disk else {}
        )

    def start(self, stream: DataFrame) -> StreamingQuery:
        interval = self.workspace.interval
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .queryName(f"{self.name} in {self.workspace.folder}")
            .option("checkpointLocation", str(self.checkpoint))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self.write)
        )
        # A query copies the session settings when it starts.
        with temporary_settings(self.workspace.spark, self.query_settings):
            return writer.start()

    @contextmanager
    def running(self, stream: DataFrame) -> Iterator[StreamingQuery]:
        """Start and yield the job's query, stopping it when the context exits."""
        with temporary_defaults(
            self.workspace.spark, _LIVE_SETTINGS if self.workspace.interval else {}
        ):
            query = self.start(stream)
            try:
                yield query
            finally:
                query.stop()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available input, then stop."""
        with self.running(stream) as query:
            if self.workspace.interval:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        return self

    def batch_name(self, batch_id: int) -> str:
        return f"{self.name}-{batch_id:010d}"

    def fan_out(self, batch: DataFrame, batch_id: int, *writers: Writer) -> None:
        """Cache a batch and run all writers on it concurrently, skipping empty batches."""
        with cached(batch):
            if batch.count():
                run_concurrently(
                    self.workspace.spark,
                    *(partial(writer, batch, batch_id) for writer in writers),
                )


class CountingJob(StreamJob):
    """A streaming aggregation by window or platform, whose state stays small regardless of post volume.

    Rows are pre-aggregated map-side. Each state partition costs a commit and an output file per
    batch, so the partition count is capped, even on a large cluster.
    """

    output_mode = "update"
    MAX_STATE_PARTITIONS = 32

    def query_settings(self) -> dict[str, str]:
        num_partitions = min(
            self.workspace.spark.sparkContext.defaultParallelism,
            self.MAX_STATE_PARTITIONS,
        )
        return super().query_settings() | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }


class TimeSeriesJob(StreamJob):
    """Maintains counts per period, accepting arbitrarily late records.

    Spark's state store would have to retain every period indefinitely. Instead, each batch is aggregated
    separately and merged into only the affected daily partitions. New days have no stored counts to merge.
    """

    schema: str
    # Key columns of a period. The last one determines its date; all columns after it are counts.
    period: tuple[str, ...]

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.table = workspace.daily_table(self.name, self.schema, self.period[-1])

    @abstractmethod
    def count(self, records: DataFrame) -> DataFrame:
        """Aggregate ``records`` into counts per period."""

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = self.by_day(self.count(batch))
        with cached(batch_counts):
            if days := self.table.days_in(batch_counts):
                new_days = set(days) - set(self.table.days())
                if not self.table.has_reached(batch_id):
                    counts = (
                        batch_counts
                        if new_days == set(days)
                        else self._with_stored(batch_counts, days)
                    )
                    self.table.rewrite(days, counts, position=batch_id)
                self.follow_up(batch_counts, days, new_days, batch_id)

    def _with_stored(self, batch_counts: DataFrame, days: Sequence[str]) -> DataFrame:
        sum_aggs = (
            F.sum(name).alias(name) for name in batch_counts.drop(*self.period).columns
        )
        return self.by_day(
            self.table.read(days)
            .unionByName(batch_counts)
            .groupBy(*self.period)
            .agg(*sum_aggs)
        )

    def by_day(self, rows: DataFrame) -> DataFrame:
        """Repartition by day. A day has a bounded number of periods, so one task can write it as one file."""
        return rows.repartition(
            min(self.workspace.spark.sparkContext.defaultParallelism, 32),
            self.table.day,
        )

    def follow_up(
        self,
        batch_counts: DataFrame,
        days: Sequence[str],
        new_days: set[str],
        batch_id: int,
    ) -> None:
        """Update downstream outputs that depend on the periods whose stored counts just changed.

        For ``new_days``, a subset of ``days``, the table contains exactly the rows of ``batch_counts``.
        """


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def keep_newest(
    table: StoredTable,
    rows: DataFrame,
    batch_id: int,
    newest_first: Sequence[Column],
    count: int,
    per: Sequence[str] = (),
) -> None:
    """Merge a batch into ``table``, keeping the latest ``count`` rows, overall or ``per`` group, ranked by ``recency``.

    If the table has a key, rows are upserted on that key.
    """
    if table.has_reached(batch_id):
        return
    existing = table.read().drop("recency")
    if table.key:
        existing = existing.join(rows, table.key, "left_anti")
    merged = existing.unionByName(rows)
    if per:
        latest_rows = top_per_group(merged, per, newest_first, count, "recency")
    else:
        latest_rows = top_rows(merged, newest_first, count, "recency")
    table.replace(latest_rows, position=batch_id)
