"""Compact the detector's small archive files into a history table partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from atalaya.filesystem import Location
from atalaya.functions.times import parse_timestamp, utc_date
from atalaya.schemas import CLASSIFIED_POST
from atalaya.sources.arrivals import list_new_files
from atalaya.sources.classified import ARCHIVE_FOLDER, decode_records
from atalaya.sources.daily_table import DailyTable
from atalaya.sources.tables import escape_glob_path

HISTORY_FOLDER = "compacted_history"


def _is_finalized_file(path: str) -> bool:
    return path.endswith(".json") and ".inprogress" not in path


class CompactedHistory:
    """All archived records with their source ``file_path``, partitioned by the UTC date of ``processed_at``.

    Each run commits its records and their source file names atomically, so a failed run leaves the
    table unchanged and a retry writes no duplicates. The archive itself is never modified.
    """

    def __init__(self, table_dir: Location):
        self.table = DailyTable(
            table_dir,
            f"{CLASSIFIED_POST}, file_path string",
            parse_timestamp("processed_at"),
        )

    def take_in(self, archive_dir: Location) -> None:
        """Ingest new finalized files and rewrite only the affected daily partitions."""
        new_files = (
            list_new_files(archive_dir, self.table.sources())
            if archive_dir.exists()
            else []
        )
        root = archive_dir.qualified()
        finalized_files = [
            file
            for file in new_files
            if _is_finalized_file(file.path.removeprefix(root))
        ]
        if not finalized_files:
            return
        lines = archive_dir.spark.read.text(
            [escape_glob_path(file.path) for file in finalized_files]
        ).select("*", "_metadata.file_path")
        records = decode_records(lines, "value", carried=["file_path"]).filter(
            "post_id IS NOT NULL"
        )
        days = self.table.days_in(records)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        merged = (
            self.table.read(days)
            .unionByName(records)
            .withColumn("day", self.table.day)
            .hint("rebalance", "day")
        )
        self.table.rewrite(days, merged, sources=finalized_files)

    def summary(self) -> DataFrame:
        """Summarize the table by ``archive_date``. Records without a valid timestamp are grouped under a null date."""
        records = self.table.read().withColumn(
            "processed", parse_timestamp("processed_at")
        )
        return records.groupBy(utc_date("processed").alias("archive_date")).agg(
            count("*").alias("records"),
            count_distinct("post_id").alias("distinct_posts"),
            count_distinct("file_path").alias("source_files"),
            count_if("is_hate_speech").alias("hate_count"),
            F.min("processed").alias("first_processed"),
            F.max("processed").alias("last_processed"),
        )


def compact_archive(spark: SparkSession, workspace: object) -> CompactedHistory:
    """Incrementally compact a workspace's detector archive into its history table."""
    workspace_dir = Location(spark, workspace)
    history = CompactedHistory(workspace_dir / HISTORY_FOLDER)
    history.take_in(workspace_dir / ARCHIVE_FOLDER)
    return history
