"""Row positions, ranks and cumulative aggregates over groups too large for one task.

A plain window sends each group to a single task. These operators instead split the order column
into range blocks of roughly equal size. The window runs within each block, and the aggregate of
the preceding blocks is joined in from a table with one row per group and block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    percentile_approx,
    zeroifnull,
)

from atalaya.filesystem import checkpoint
from atalaya.functions.expressions import typed_literal
from atalaya.operators.joins import broadcast_join, choose_join

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 500


def estimate_block_bounds(
    df: DataFrame, order_col: str, num_blocks: int
) -> list[float]:
    """Return ascending bounds that split a numeric column into at most ``num_blocks`` similarly sized ranges.

    As in Spark's range partitioning, the bounds are estimated from a sample of limited size. They
    only affect load balancing; any bounds give the same results.
    """
    if num_blocks < 2:
        return []
    sample_size = num_blocks * _SAMPLES_PER_BLOCK
    sample = df.select(col(order_col).cast("double")).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    fractions = typed_literal(
        [i / num_blocks for i in range(1, num_blocks)], "array<double>"
    )
    return sorted(
        set(
            sample.select(percentile_approx(order_col, fractions, sample_size)).first()[
                0
            ]
            or ()
        )
    )


def find_block_index(order_col: str, bounds: Sequence[float]) -> Column:
    """Return the number of ascending ``bounds`` below the column's value, using binary search."""
    if not bounds:
        return lit(0)
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(bounds).bit_length()))
    )
    values = ", ".join(f"double('{bound!r}')" for bound in bounds)
    return expr(
        f"""
        aggregate(array({steps}), 0,
                  (below, step) -> IF(get(array({values}), below + step - 1) < `{order_col}`, below + step, below))"""
    )


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    block: Column | None,
) -> DataFrame:
    if block is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        block = find_block_index(
            order_col,
            estimate_block_bounds(df, order_col, _BLOCKS_PER_PARTITION * partitions),
        )
    blocked_df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        blocked_df.groupBy(*block_keys)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *block_keys,
            *(
                aggregate(name).over(preceding_blocks).alias(f"_carried_{name}")
                for name in values
            ),
        )
    )
    result_cols = (
        combine(col(f"_carried_{name}"), aggregate(value).over(preceding_rows)).alias(
            name
        )
        for name, value in values.items()
    )
    return blocked_df.join(prefix_aggs, block_keys).select(*df.columns, *result_cols)


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add the sum of each named value over the preceding rows of the group, or 0 for the first row.

    Keys must not be null, and ``order_col`` must be numeric and unique within a group. Blocks are
    derived from its quantiles, unless ``block`` supplies an index that is non-decreasing in that order.
    """

    def add(prefix_sum: Column, local_sum: Column) -> Column:
        return zeroifnull(prefix_sum) + zeroifnull(local_sum)

    return _with_preceding_aggregate(df, keys, order_col, values, F.sum, add, block)


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_col: str, values: Mapping[str, Column]
) -> DataFrame:
    """Add the maximum of each named value over the preceding rows of the group, or null if there is none."""
    return _with_preceding_aggregate(df, keys, order_col, values, F.max, greatest, None)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add each row's zero-based position in its group."""
    return with_preceding_sums(df, keys, order_col, {output_col: lit(1)}, block)


def with_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows with a higher score. Null scores rank last.

    Only the score histogram is sorted, which avoids a global sort of the input.
    The input is scanned twice.
    """
    keyed_df = df.selectExpr(
        "*",
        f"coalesce(nanvl(-`{score_col}`, double('-inf')), double('inf')) AS _descent",
    )
    histogram = checkpoint(keyed_df.groupBy("_descent").count())
    join = choose_join(histogram)
    single_block = lit(0) if join is broadcast_join else None
    higher_counts = with_preceding_sums(
        histogram, [], "_descent", {"higher": col("count")}, single_block
    )
    ranks = higher_counts.selectExpr("_descent", f"higher + 1 AS `{output_col}`")
    return join(keyed_df, ranks, ["_descent"]).select(*df.columns, output_col)


def split_into_overlapping_chunks(
    df: DataFrame, position_col: str, chunk_rows: int, overlap: int
) -> DataFrame:
    """Assign rows to chunks by position, copying the preceding ``overlap`` rows into each chunk.

    Adds ``chunk`` and ``is_context``, which flags the copied rows. A trailing window of up to
    ``overlap + 1`` rows that is computed per group and chunk is exact for all non-context rows.
    """
    primary_chunk = f"`{position_col}` div {chunk_rows}"
    return df.selectExpr(
        "*",
        f"explode(sequence({primary_chunk}, (`{position_col}` + {overlap}) div {chunk_rows})) AS chunk",
    ).selectExpr("*", f"chunk != {primary_chunk} AS is_context")
