"""Time series for the dashboard's live chart, built from the output of :func:`windows.count_per_second`."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, inline, when

from atalaya.functions.expressions import typed_literal
from atalaya.functions.numbers import percent
from atalaya.operators.windows import RATE_SERIES

# The chart's minimum, default and maximum look-back periods, in seconds.
DEFAULT_LOOK_BACK = 60
LOOK_BACKS = (10, DEFAULT_LOOK_BACK, 300)
_TARGET_POINTS = 40
_POINTS_IN_CURRENT_RATE = 3


class Bucket(NamedTuple):
    """A chart's time bucket at index ``point`` of ``points``, ending ``end_age`` seconds before now."""

    window_seconds: int
    bucket_seconds: int
    point: int
    points: int
    end_age: int


def buckets(look_back: int) -> list[Bucket]:
    """Split a look-back period into about 40 equal buckets, ending one second before the current second."""
    seconds = min(max(look_back, LOOK_BACKS[0]), LOOK_BACKS[-1])
    width = round(seconds / _TARGET_POINTS) or 1
    num_points = seconds // width
    return [
        Bucket(seconds, width, i, num_points, 1 + (num_points - 1 - i) * width)
        for i in range(num_points)
    ]


def _count_per_bucket(
    per_second_counts: DataFrame, look_backs: Sequence[int]
) -> DataFrame:
    all_buckets = sorted(
        {bucket for look_back in look_backs for bucket in buckets(look_back)}
    )
    bucket_type = (
        f"array<struct<{', '.join(f'{field} int' for field in Bucket._fields)}>>"
    )
    # There is at most one row per second, so only the latest max_rows can fall in the chart's range.
    max_rows = max(bucket.end_age + bucket.bucket_seconds for bucket in all_buckets) + 1
    latest_counts = per_second_counts.orderBy(desc("second_start")).limit(max_rows)
    in_bucket = (
        "now - unix_seconds(second_start) - end_age BETWEEN 1 AND bucket_seconds"
    )
    return (
        latest_counts.selectExpr("*", "max(unix_seconds(second_start)) OVER () AS now")
        .select(
            "*",
            inline(
                typed_literal([bucket._asdict() for bucket in all_buckets], bucket_type)
            ),
        )
        .groupBy(*Bucket._fields, "now")
        .agg(
            *(
                expr(f"sum(IF({in_bucket}, {series}, 0)) AS {series}")
                for series in RATE_SERIES
            )
        )
    )


def compute_rate_series(
    per_second_counts: DataFrame, look_backs: Sequence[int] = LOOK_BACKS
) -> DataFrame:
    """Compute per-second rates by look-back and bucket (including empty ones), relative to the latest input second."""
    return _count_per_bucket(per_second_counts, look_backs).selectExpr(
        "window_seconds",
        "timestamp_seconds(now - end_age) AS point_time",
        "bucket_seconds",
        *(f"round({series} / bucket_seconds, 1) AS {series}" for series in RATE_SERIES),
    )


def rate_trends(
    per_second_counts: DataFrame, look_backs: Sequence[int] = LOOK_BACKS
) -> DataFrame:
    """Compute the change between the chart's two halves per look-back and series, plus the current total rate."""
    is_recent = f"point >= points - {_POINTS_IN_CURRENT_RATE}"
    change_pct = when(
        col("first_half") > 0,
        percent(expr("second_half - first_half"), "first_half", 1),
    )
    return (
        _count_per_bucket(per_second_counts, look_backs)
        .selectExpr("*", "bigint(round(total * 10 / bucket_seconds)) AS rate_tenths")
        .unpivot(
            ["window_seconds", "point", "points", "rate_tenths"],
            list(RATE_SERIES),
            "series",
            "amount",
        )
        .groupBy("window_seconds", "series")
        .agg(
            expr("sum(amount) FILTER (WHERE point < points div 2) AS first_half"),
            expr("sum(amount) FILTER (WHERE point >= points div 2) AS second_half"),
            expr(f"sum(rate_tenths) FILTER (WHERE {is_recent}) AS latest_tenths"),
        )
        .select(
            "window_seconds",
            "series",
            "first_half",
            "second_half",
            change_pct.otherwise(expr("IF(second_half > 0, 100D, 0D)")).alias(
                "change_pct"
            ),
            expr(
                f"bigint(round(latest_tenths / {10 * _POINTS_IN_CURRENT_RATE})) AS current_rate"
            ),
        )
    )
