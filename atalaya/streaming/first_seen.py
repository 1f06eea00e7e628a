"""Streaming deduplication that keeps the first row for each key.

``dropDuplicates`` keeps an arbitrary row when duplicates share a micro-batch, and shuffles all duplicates
of a key to one task. Here Spark's state holds only a count per key. If a key's row count in a batch
equals its all-time count, the key is new, and its earliest row is kept. Both steps are aggregations,
so duplicates are combined map-side before the shuffle.

Rows need a ``sequence`` for ordering and an ``identity`` as the key; rows with a null key are all kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, min_by, struct

from atalaya.session import is_local, get_unset_defaults
from atalaya.streaming.job import StreamJob

_ROCKS_DB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup for every key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def with_occurrence_counts(stream: DataFrame) -> DataFrame:
    """Union the stream with one all-time count row for each key in the batch. Use with update output mode."""
    counts = (
        stream.filter("identity IS NOT NULL")
        .groupBy("identity")
        .agg(count("*").alias("sightings"))
    )
    return stream.unionByName(counts, allowMissingColumns=True)


def filter_first_occurrences(batch: DataFrame) -> DataFrame:
    """Filter a micro-batch from :func:`with_occurrence_counts` to the first row of each new key, plus null-key rows."""
    data_columns = [column for column in batch.columns if column != "sightings"]
    return (
        batch.groupBy("identity", expr("IF(identity IS NULL, sequence, NULL)"))
        .agg(
            min_by(struct(*data_columns), "sequence").alias("earliest"),
            expr("count(sequence) = max(sightings) AS is_new"),
        )
        .filter("identity IS NULL OR is_new")
        .select("earliest.*")
    )


class FirstSeenJob(StreamJob):
    """A stateful job that tracks every deduplication key across batches and restarts.

    The state can outgrow the heap, so it is kept in RocksDB unless the session configures a state store provider.
    """

    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_occurrence_counts(stream)

    def query_settings(self) -> dict[str, str]:
        spark = self.workspace.spark
        # Spark's default of 200 state partitions suits a cluster; in local mode, one per core performs better.
        local_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        return super().query_settings() | get_unset_defaults(
            spark, _ROCKS_DB_SETTINGS | (local_conf if is_local(spark) else {})
        )
