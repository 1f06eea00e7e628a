"""Shuffle and shard a corpus of any size using a seeded two-pass external shuffle.

The first pass partitions rows into buckets by a seeded hash. The second pass loads one bucket into memory
at a time and applies a Fisher-Yates shuffle. Concatenating the buckets gives a uniformly random
permutation of the corpus (Rao 1961, Sandelius 1962), with one exchange and no global sort.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    shuffle,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from atalaya.llm.rows import with_random_keys

# Spark's maximum number of shuffle partitions. This also bounds the size of the bucket offsets table.
_MAX_BUCKETS = 2**24
_ROW_OVERHEAD_BYTES = 128


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 * 2**20,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive 0-based position within the shard.

    Shards are contiguous ranges of the permutation, and their row counts differ by at most one.
    The same rows, seed and ``bucket_bytes`` give the same result, regardless of input partitioning.
    A task needs a few times ``bucket_bytes`` of memory; set it as high as executor memory allows.

    No row is dropped or modified: null and empty texts, null keys and duplicate rows each get their own
    slot, and a text larger than ``bucket_bytes`` just produces a larger bucket. Existing ``shard`` and
    ``slot`` columns are replaced. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_bytes = sum(
        map(_estimate_field_bytes, docs.schema), lit(_ROW_OVERHEAD_BYTES).cast("long")
    )
    num_rows, total_bytes = docs.select(
        count("*"), zeroifnull(F.sum(row_bytes))
    ).first()
    num_buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    if num_buckets > _MAX_BUCKETS:
        raise ValueError(
            f"{num_buckets} buckets are more than Spark can address; raise bucket_bytes"
        )

    bucketed = with_random_keys(docs.drop("shard", "slot"), keys, seed)
    bucketed = bucketed.withColumn(
        "bucket", pmod("ticket", lit(num_buckets)).cast("int")
    )
    shuffled = _shuffle_buckets(bucketed, num_buckets, seed).join(
        broadcast(_compute_bucket_offsets(bucketed)), "bucket"
    )
    sharded = shuffled.selectExpr(
        "record", "rows_before + place AS position"
    ).selectExpr("*", f"position * {num_shards} div {max(num_rows, 1)} AS shard")
    shard_start_expr = f"(shard * {num_rows} + {num_shards - 1}) div {num_shards}"
    return sharded.selectExpr(
        "record.*", "int(shard) AS shard", f"position - {shard_start_expr} AS slot"
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's in-memory size in bytes. Buckets hold entire rows, so every column contributes."""
    value = col("`{}`".format(field.name.replace("`", "``")))
    if isinstance(field.dataType, StringType | BinaryType):
        return zeroifnull(octet_length(value))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return zeroifnull(octet_length(value.cast("string")))
    return lit(8)


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's offset: the row count of all preceding buckets. Only the keys are read."""
    rows_before = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    return (
        bucketed.groupBy("bucket")
        .count()
        .select("bucket", rows_before.alias("rows_before"))
    )


def _shuffle_buckets(bucketed: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Assign each ``record`` a random position, ``place``, within its ``bucket``.

    Spark's ``shuffle`` function is Fisher-Yates, seeded per partition. Using one partition per bucket and
    sorting its rows first makes the result deterministic across task retries.
    """
    grouped = (
        bucketed.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(collect_list(struct("ticket", "record")).alias("entries"))
    )
    sorted_entries = expr(
        "array_sort(entries, (a, b) -> int(a.ticket > b.ticket) - int(a.ticket < b.ticket))"
    )
    shuffled_entries = shuffle(
        sorted_entries, random.Random(seed).getrandbits(62)
    ).alias("entries")
    exploded = grouped.select("bucket", shuffled_entries).selectExpr(
        "bucket", "posexplode(entries) AS (place, entry)"
    )
    return exploded.select("bucket", "place", "entry.record")


def write_shards(sharded: DataFrame, output_dir: object) -> DataFrame:
    """Write rows to ``output_dir``, which must not exist, as ``shard=N/*.parquet`` and read them back.

    Reading a shard's files in part-number order returns its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        str(output_dir)
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(str(output_dir))
