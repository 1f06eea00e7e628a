"""Readers for the input tables. Each is stored at ``<data_dir>/<name>.parquet`` as a file or a directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_replace

from atalaya.filesystem import Location
from atalaya.operators.matching import Lexicon
from atalaya.schemas import TABLES

MAX_BYTES_PER_BATCH = "spark.atalaya.maxBytesPerBatch"
_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the current lexicon."""
    return Lexicon(read_table(spark, data_dir, "lexicon"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. A single large file can exceed this limit."""
    return int(
        spark.conf.get(MAX_BYTES_PER_BATCH, None)
        or _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in size-limited micro-batches, oldest file first.

    File order may differ from log order. Use ``arrivals.stream_in_log_order`` if log order matters.
    """
    path = f"{data_dir}/{name}.parquet"
    if Location(spark, path).is_file():
        # The file stream source requires a directory or glob pattern, not a plain file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxBytesPerTrigger", get_max_batch_bytes(spark))
        .parquet(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files at ``path`` in the format of the ``*_lines`` tables.

    ``file_path`` is relative to ``path``. Filters on it or on ``file_name`` prune entire files.
    """
    depth = Location(spark, path).qualified().count("/")
    return spark.read.text(str(path), recursiveFileLookup=True).select(
        regexp_replace(
            "_metadata.file_path", rf"\A(?:[^/]*(?:/|\z)){{{depth + 1}}}", ""
        ).alias("file_path"),
        "_metadata.file_name",
        col("value").alias("line"),
    )


def read_numbered_lines(
    spark: SparkSession, data_dir: str, table: str, path: str | None
) -> DataFrame:
    """Read lines with IDs from the text files at ``path`` if given, otherwise from a ``*_lines`` table."""
    if path is None:
        return read_table(spark, data_dir, table)
    # A retried file scan returns the same rows in the same order, so these IDs are stable.
    return read_lines(spark, path).select(
        monotonically_increasing_id().alias("line_id"), "file_name", "line"
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )
