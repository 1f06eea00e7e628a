"""Readers for the history of classified posts, from the log or the file archive."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from atalaya.filesystem import Location
from atalaya.functions.records import parse_json_object
from atalaya.operators.groups import first_per_key
from atalaya.operators.layout import repartition_if_small, with_pushdown_barrier
from atalaya.schemas import CLASSIFIED_POST, CLASSIFIED_RECORD
from atalaya.sources.tables import empty_table, read_lines, read_table

logger = logging.getLogger(__name__)

ARCHIVE_FOLDER = "archive"
MODES = ("log", "files", "auto")

Step = Callable[[DataFrame], DataFrame]


def deduplicate_posts(log: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once log, keeping the first record for each non-null post ID."""
    return first_per_key(log.filter("post_id IS NOT NULL"), ["post_id"], "record_id")


def decode_records(
    df: DataFrame,
    json_column: str,
    record_id: str = "CAST(NULL AS bigint)",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Parse classified posts from a JSON column, dropping rows that aren't complete JSON objects."""
    decoded_df = with_pushdown_barrier(
        df, "record", parse_json_object(json_column, CLASSIFIED_RECORD)
    )
    records = decoded_df.filter("record IS NOT NULL").selectExpr(
        f"{record_id} AS record_id", "record.*", *carried
    )
    return records.withColumnRenamed("timestamp", "sent_at")


def decode_log(messages: DataFrame) -> DataFrame:
    """Decode classified topic messages into log records. Supports batch and streaming input."""
    return decode_records(messages, "payload", record_id="message_id")


def decode_archive(lines: DataFrame) -> DataFrame:
    """Decode archive lines into posts, skipping in-progress files, malformed lines and null post IDs."""
    committed_lines = lines.filter(
        "endswith(file_path, '.json') AND NOT contains(file_path, '.inprogress')"
    )
    return decode_records(committed_lines, "line").filter("post_id IS NOT NULL")


def read_archive(spark: SparkSession, folder: object) -> DataFrame:
    """Recursively read posts from a JSON Lines directory. Return an empty DataFrame if it doesn't exist."""
    if not Location(spark, folder).exists():
        return empty_table(spark, CLASSIFIED_POST)
    return decode_archive(read_lines(spark, str(folder)))


class History(NamedTuple):
    """Classified records and their provenance: 'log', 'files' or 'none'. ``mode`` is the requested read mode."""

    provenance: str
    records: DataFrame
    mode: str | None = None

    def posts(self, *transforms: Step) -> DataFrame:
        """Return the posts, deduplicated if read from the log and as written if read from the archive.

        ``transforms`` add columns derived from the text. They run before deduplication so that
        their small outputs are shuffled instead of the full text.
        """
        df = self.records.filter("post_id IS NOT NULL")
        if transforms and self.provenance == "log":
            df = repartition_if_small(df, "record_id")
        for transform in transforms:
            df = transform(df)
        return deduplicate_posts(df) if self.provenance == "log" else df


def choose_history(
    spark: SparkSession,
    mode: str,
    log: Callable[[], DataFrame],
    files: Callable[[], DataFrame],
) -> History:
    """Load history from the source selected by ``mode``. Sources are never combined.

    Mode 'auto' uses the log if it is readable and contains a post, and otherwise falls back to the files.
    If the selected source has no posts, the result is empty and its provenance is 'none'.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if mode == "auto":
        try:
            history = choose_history(spark, "log", log, files)
            if history.provenance == "log":
                return history._replace(mode=mode)
        except (PySparkException, Py4JJavaError, OSError) as error:
            logger.warning(
                "The classified log can't be read, so the archive is used: %s", error
            )
        return choose_history(spark, "files", log, files)._replace(mode=mode)
    records = log() if mode == "log" else files()
    if records.filter("post_id IS NOT NULL").isEmpty():
        return History("none", empty_table(spark, CLASSIFIED_POST), mode)
    return History(mode, records, mode)


def load_history(spark: SparkSession, data_dir: str, mode: str = "auto") -> History:
    """Load history from the ``classified_posts`` or ``archive_lines`` table using :func:`choose_history`."""
    return choose_history(
        spark,
        mode,
        log=lambda: read_table(spark, data_dir, "classified_posts"),
        files=lambda: decode_archive(read_table(spark, data_dir, "archive_lines")),
    )


def load_log_history(spark: SparkSession, data_dir: str) -> History:
    """Load history from the ``classified_posts`` table without scanning its rows."""
    return History("log", read_table(spark, data_dir, "classified_posts"))
