"""Partitioning and predicate pushdown controls for expensive per-row computations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

_MAX_SPREAD = 8


def repartition_if_small(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a small input to use idle cores for expensive per-row work.

    A Parquet row group is read by one task, so a small table or micro-batch may use a single core.
    An input with more partitions than cores is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if not 0 < num_partitions <= num_cores:
        return df
    return df.repartition(min(num_cores, num_partitions * _MAX_SPREAD), partition_col)


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if a downstream filter references it.

    Catalyst pushes a filter below a projection by inlining the projected expression into the
    predicate. It can't do so with the output of a generator.
    """
    return df.withColumn(output_col, explode(array(expr)))
