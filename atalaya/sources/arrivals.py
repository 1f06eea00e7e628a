"""Incremental file discovery and streaming of a log's backlog in ID order."""

import math
import time
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from atalaya.filesystem import Location, ManagedDirectory
from atalaya.schemas import TABLES
from atalaya.sources.stores import BatchLog, write_source_manifest
from atalaya.sources.tables import get_max_batch_bytes, escape_glob_path

# Each task reads and writes one ID range. Sizes are compressed bytes; shuffle data is several times larger.
_MIN_RANGE_BYTES = 4096
_MAX_RANGE_BYTES = 16 * 1024 * 1024
_MIN_BYTES_PER_CORE = 1024 * 1024


class InputFile(NamedTuple):
    """A file identified by path, size and modification time, so an overwritten file counts as new."""

    path: str
    size: int
    modified: int


def list_new_files(path: Location, processed_files: Iterable[list]) -> list[InputFile]:
    """Recursively list the files at ``path`` that aren't in ``processed_files``, without opening them."""
    listing_df = (
        path.spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(path))
    )
    current_files = listing_df.selectExpr(
        "path", "length", "unix_millis(modificationTime)"
    ).collect()
    return sorted(
        {InputFile(*row) for row in current_files}
        - {InputFile(*file) for file in processed_files}
    )


def read_new_rows(
    table: Location, schema: str, processed_files: Iterable[list]
) -> tuple[list[InputFile], DataFrame | None]:
    """Return a Parquet table's new files and their rows. The DataFrame is None if there are no new files."""
    files = list_new_files(table, processed_files)
    paths = [escape_glob_path(file.path) for file in files]
    return files, table.spark.read.schema(schema).parquet(*paths) if files else None


def _range_bytes(spark: SparkSession) -> int:
    bytes_per_core = get_max_batch_bytes(spark) // spark.sparkContext.defaultParallelism
    return min(max(bytes_per_core, _MIN_RANGE_BYTES), _MAX_RANGE_BYTES)


def range_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of range partitions for a backlog of ``size_bytes``.

    Spreads the backlog across cores while keeping each task small and within one core's share of a micro-batch.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(size_bytes / _range_bytes(spark)),
        min(math.ceil(size_bytes / _MIN_BYTES_PER_CORE), cores),
    )


def _prune_schema(schema: str, columns: Sequence[str]) -> str:
    """Prune a log's schema to its leading ID column and ``columns``."""
    fields = StructType.fromDDL(schema)
    return StructType(
        [fields[name] for name in dict.fromkeys([fields.names[0], *columns])]
    ).toDDL()


def _require_columns(log: BatchLog) -> None:
    """Reject previously pruned columns, which would read as null. The latest batch has the narrowest schema."""
    if batches := log.batch_names():
        stored_columns = log.folder.spark.read.parquet(
            str(log.folder / batches[-1])
        ).columns
        if missing := sorted(
            set(StructType.fromDDL(log.schema).names) - set(stored_columns)
        ):
            raise ValueError(
                f"{log.folder} was written without {', '.join(missing)}; use another workspace"
            )


def stream_in_log_order(
    data_dir: str, name: str, folder: Location, columns: Sequence[str] = ()
) -> DataFrame:
    """Stream a table's current rows in bounded micro-batches that follow the ID order of its first column.

    Spark orders a file stream by modification time, not by ID. Files added since the last call are therefore
    range-partitioned by ID and written to ``folder`` with modification times in partition order. Files that
    arrive later are assumed to continue the log.

    Spark can't push column pruning through this copy. Pass ``columns`` to shuffle and store only those
    columns and the ID.
    """
    spark = folder.spark
    schema = _prune_schema(TABLES[name], columns) if columns else TABLES[name]
    ordered_log = BatchLog(folder / name, schema)
    _require_columns(ordered_log)
    files, df = read_new_rows(
        Location(spark, f"{data_dir}/{name}.parquet"), schema, ordered_log.sources()
    )
    if files:
        num_ranges = range_count(spark, sum(file.size for file in files))
        mtime_ms = max([int(time.time() * 1000), *map(int, ordered_log.batch_names())])
        with ManagedDirectory.inside(ordered_log.folder) as staging:
            partitioned_df = (
                df.repartitionByRange(num_ranges, df.columns[0])
                if num_ranges > 1
                else df.coalesce(1)
            )
            partitioned_df.write.parquet(str(staging))
            for part in sorted(
                staging.names(), key=lambda part: (int(part.split("-")[1]), part)
            ):
                (staging / part).set_modified(mtime_ms := mtime_ms + 1)
            write_source_manifest(staging, files)
            staging.commit_as(ordered_log.folder / str(mtime_ms))
    # A pruned copy's size understates the original input, so limit batches by file count (one file per range).
    return ordered_log.stream(
        max_files=(
            max(get_max_batch_bytes(spark) // _range_bytes(spark), 1)
            if columns
            else None
        )
    )
