"""Rolling latency statistics and SLA violations."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from atalaya.functions.numbers import percent
from atalaya.operators.ordering import (
    split_into_overlapping_chunks,
    with_position,
    with_preceding_sums,
)

SLA_MS = 2000
HISTORY_SIZE = 1000
# With this many samples or fewer, p95 isn't meaningful and falls back to the latest latency.
SHORT_HISTORY_SIZE = 20

_ROWS_PER_CHUNK = 20_000


def sla_alerts(latencies: DataFrame, sla_ms: int = SLA_MS) -> DataFrame:
    """Return one alert per ``posts.message_latencies`` row whose latency exceeds ``sla_ms``."""
    return latencies.where(f"latency_ms > {sla_ms}").selectExpr(
        "message_id",
        "'SLA_VIOLATION' AS alert_type",
        "post_id",
        "latency_ms",
        f"{sla_ms} AS sla_ms",
        "received_at AS alerted_at",
    )


def history_statistics(history: str) -> list[Column]:
    """Return ``avg_latency_ms``, ``p95_latency_ms`` and ``last_latency_ms`` for an oldest-first latency array."""
    total = f"aggregate({history}, 0::decimal(37,12), (sum, ms) -> (sum + ms::decimal(37,12))::decimal(37,12))"
    last = f"try_element_at({history}, -1)"
    p95 = f"sort_array({history})[int(size({history}) * 95 div 100)]"
    return [
        expr(
            f"double(round(try_divide({total}, size({history})::decimal(7,0)), 2)) AS avg_latency_ms"
        ),
        expr(
            f"IF(size({history}) > {SHORT_HISTORY_SIZE}, {p95}, {last}) AS p95_latency_ms"
        ),
        expr(f"{last} AS last_latency_ms"),
    ]


def with_rolling_statistics(
    df: DataFrame,
    key: str,
    order_by: str,
    window_size: int = HISTORY_SIZE,
    chunk_size: int = _ROWS_PER_CHUNK,
    position: Column | None = None,
    carried: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute the rolling mean and exact p95 of ``latency_ms`` over the last ``window_size`` rows per key.

    Each key's rows are split into overlapping chunks of bounded size, so even a hot key is
    distributed across the cluster. Chunks are processed in pandas, whose rolling quantile takes
    logarithmic time per row; a Spark window would re-sort the whole frame. Latencies must be whole numbers.

    If each row's zero-based ``position`` within its key is known, pass it to skip row numbering.
    ``carried`` lists passthrough columns. They go through pandas, so they should be numbers or short strings.
    """

    def compute_chunk_stats(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("position")
        latencies = chunk["latency_ms"]
        prefix_sums = latencies.to_numpy(np.int64).cumsum()
        rolling_sums = (
            prefix_sums
            - np.concatenate([np.zeros(window_size, np.int64), prefix_sums])[
                : len(prefix_sums)
            ]
        )
        # For n values, "higher" picks position ceil(0.95 (n - 1)), which equals floor(0.95 n).
        p95 = latencies.rolling(window_size, min_periods=1).quantile(
            0.95, interpolation="higher"
        )
        output_rows = chunk.assign(total=rolling_sums, p95=p95)[~chunk["is_context"]]
        return output_rows.drop(columns=["chunk", "is_context"])

    columns = order_by, key, "latency_ms", *carried
    if position is None:
        indexed = with_position(df.select(*columns), [key], order_by, "position")
    else:
        indexed = df.select(*columns, position.alias("position"))
    schema = indexed.selectExpr("*", "0L AS total", "0D AS p95").schema
    chunks = split_into_overlapping_chunks(
        indexed, "position", chunk_size, window_size - 1
    ).groupBy(key, "chunk")
    sample_count = f"least(position + 1, {window_size})"
    return chunks.applyInPandas(compute_chunk_stats, schema).selectExpr(
        "* EXCEPT (position, total, p95)",
        f"round(total / {sample_count}, 2) AS avg_latency_ms",
        f"IF({sample_count} > {SHORT_HISTORY_SIZE}, p95, latency_ms) AS p95_latency_ms",
    )


def with_running_violations(
    df: DataFrame, key: str, order_by: str, sla_ms: int = SLA_MS
) -> DataFrame:
    """Add an SLA violation flag and, per key, the row number and the count and rate of preceding violations."""
    flagged = df.withColumn("is_violation", col("latency_ms") > sla_ms)
    counts = {"earlier": lit(1), "sla_violations": col("is_violation").cast("int")}
    return with_preceding_sums(flagged, [key], order_by, counts).select(
        *flagged.columns,
        expr("earlier + 1 AS processed"),
        "sla_violations",
        percent("sla_violations", expr("earlier + 1")).alias("sla_violation_rate"),
    )
