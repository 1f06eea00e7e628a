"""Strategies for joining a large, possibly skewed table with a lookup table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

BROADCAST_BYTES = "spark.atalaya.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

Join = Callable[..., DataFrame]


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup`` to join without shuffling ``rows``. Use only when the lookup's size is bounded."""
    return rows.join(broadcast(lookup), list(keys), how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join with salted keys to spread each key's rows across all partitions.

    The salt is a hash of the row, so it is deterministic across task retries. Lookup rows are
    replicated only for the salts that occur with their key, which avoids inflating rare keys.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(*rows.columns), lit(num_salts))
    )
    salted_lookup = (
        salted_rows.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def choose_join(lookup: DataFrame) -> Join:
    """Scan ``lookup`` to estimate its size and choose a join strategy.

    Return :func:`broadcast_join` up to ``spark.atalaya.broadcastBytes``, otherwise :func:`salted_join`.
    """
    size_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return (
        broadcast_join
        if size_bytes <= get_broadcast_limit(lookup.sparkSession)
        else salted_join
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Scan a materialized lookup table and add a broadcast hint if its size is within the threshold."""
    return broadcast(lookup) if choose_join(lookup) is broadcast_join else lookup


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using a strategy chosen by lookup size. The lookup is scanned twice, so materialize it if expensive."""
    return choose_join(lookup)(rows, lookup, keys, how)
