"""Top-N selection, globally or per group, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number

# Up to this rank, Spark applies a filter on row_number() before the shuffle as well as after it.
MAX_ROWS_PER_GROUP = 1000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based rank in ``rank_col``.

    Each map task emits at most ``limit`` rows per group, so a hot key is trimmed before the
    shuffle and no single task receives all of its rows.
    """
    if limit > MAX_ROWS_PER_GROUP:
        raise ValueError(
            f"use ordering.with_position for more than {MAX_ROWS_PER_GROUP} rows per group"
        )
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"`{rank_col}` <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` value."""
    return first_per_key(df, keys, desc(order_by))


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows with a one-based rank. Only those rows are moved to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )
