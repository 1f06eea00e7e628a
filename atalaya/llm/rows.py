"""Row keys and helpers for joining filter results back to rows whose ids may be null or duplicated."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from atalaya.filesystem import materialize
from atalaya.operators.groups import first_per_key
from atalaya.operators.joins import broadcast_if_small

_DUPLICATES_PER_TASK = 10_000


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def id_key() -> Column:
    """Return a null-safe join key on ``doc_id``."""
    return struct(col("doc_id").cast("long").alias("doc_id")).alias("id_key")


def row_key() -> Column:
    """Return a null-safe join key on ``doc_id`` and a hash of ``text``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    ).alias("row_key")


def select_texts_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Select ``text`` from the rows whose ``doc_id`` matches an ``id_key`` in ``ids``."""
    distinct_ids = broadcast_if_small(materialize(ids.select("id_key").distinct()))
    return (
        docs.select(id_key(), "text")
        .join(distinct_ids, "id_key", "semi")
        .select("text")
    )


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``verdicts``, which has the columns ``row_key`` and ``kept``.

    Rows without a verdict are retained. Rows that share a key with verdicts are deduplicated to one
    row if any of those verdicts is ``kept``, and are all dropped otherwise.
    """
    verdicts_by_key = verdicts.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize(
        verdicts_by_key.filter("NOT kept OR rows > 1").drop("rows")
    )
    keyed = docs.select(row_key(), struct("*").alias("record"))
    retained = keyed.join(broadcast_if_small(affected_keys), "row_key", "anti")
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicates = keyed.join(broadcast_if_small(duplicate_keys), "row_key", "semi")
        retained = retained.unionByName(
            first_per_key(duplicates, ["row_key"], xxhash64(to_json("record")))
        )
    return retained.select("record.*")


def with_random_keys(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Wrap each row in a ``record`` struct and add a uniformly random 64-bit key, ``ticket``.

    Random keys depend only on the seed and the rows, not on row order or partitioning, so they are stable
    across task retries. Rows with the same ``keys``, including exact duplicates, get different random keys.
    """
    keyed = df.select(
        xxhash64(lit(seed), *keys).alias("ticket"), struct("*").alias("record")
    )
    duplicate_keys = materialize(
        keyed.groupBy("ticket").count().filter("count > 1").select("ticket")
    )
    if duplicate_keys.isEmpty():
        return keyed
    duplicate_keys = broadcast_if_small(duplicate_keys)
    numbered_duplicates = (
        keyed.join(duplicate_keys, "ticket", "semi")
        .groupBy("ticket", "record")
        .count()
        .withColumn("ticket", xxhash64("ticket", to_json("record")))
        .selectExpr(
            "*", f"explode(sequence(0L, count - 1, {_DUPLICATES_PER_TASK})) AS first"
        )
        .repartition("ticket", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_DUPLICATES_PER_TASK}, count) - 1)) AS copy",
        )
    )
    rekeyed = numbered_duplicates.select(
        xxhash64("ticket", "copy").alias("ticket"), "record"
    )
    return keyed.join(duplicate_keys, "ticket", "anti").unionByName(rekeyed)
