"""Time-windowed counts of classified posts. The aggregations support batch and streaming DataFrames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window

from atalaya.functions.numbers import percent
from atalaya.functions.times import DAY, parse_timestamp, period_number, period_start
from atalaya.functions.verdicts import detection_count_aggs, is_toxic, toxic_count_aggs
from atalaya.operators.layout import with_pushdown_barrier
from atalaya.operators.ordering import split_into_overlapping_chunks, with_position

TREND_SECONDS = 60
TREND_SLIDE_SECONDS = 10
# Allowed lateness for out-of-order posts in event-time (send time) windows.
WATERMARK_DELAY_SECONDS = 5
BURST_SECONDS = 30
BURST_THRESHOLD = 5
# A peak is a trend window above PEAK_MIN_COUNT and above PEAK_FACTOR times the mean of the last PEAK_HISTORY_WINDOWS.
PEAK_HISTORY_WINDOWS = 12
PEAK_FACTOR = 2
PEAK_MIN_COUNT = 5

DETECTION_COUNT_EXPR = (
    "hate_count + terruco_count + discrimination_count + political_count"
)
RATE_SERIES = ("total", "hate", "terruco", "discrim", "political")

_WINDOWS_PER_CHUNK = 20_000


def with_valid_timestamp(records: DataFrame, column: str = "processed_at") -> DataFrame:
    """Parse ``column`` as a timestamp and drop records where it is null or invalid."""
    return with_pushdown_barrier(records, column, parse_timestamp(column)).filter(
        f"{column} IS NOT NULL"
    )


def running_totals(records: DataFrame) -> DataFrame:
    """Return a single row with the record count, detection counts and toxicity rates."""
    totals = records.agg(count("*").alias("total_processed"), *detection_count_aggs())
    return with_toxic_rates(totals.drop("political_count"))


def with_toxic_rates(totals: DataFrame) -> DataFrame:
    """Add ``hate_rate`` and ``terruco_rate`` as percentages of all processed posts."""
    return totals.withColumns(
        {
            f"{category}_rate": percent(f"{category}_count", "total_processed")
            for category in ("hate", "terruco")
        }
    )


def count_per_second(records: DataFrame) -> DataFrame:
    """Return the ``RATE_SERIES`` counts for each ``second_start`` with at least one record."""
    by_second = records.groupBy(period_start("processed_at", 1))
    return by_second.agg(count("*"), *detection_count_aggs()).toDF(
        "second_start", *RATE_SERIES
    )


def trend_windows(
    records: DataFrame,
    seconds: int = TREND_SECONDS,
    slide_seconds: int = TREND_SLIDE_SECONDS,
) -> DataFrame:
    """Count detections per non-empty sliding window. ``total`` counts detections, not records."""
    return (
        records.groupBy(
            window("processed_at", f"{seconds} seconds", f"{slide_seconds} seconds")
        )
        .agg(*detection_count_aggs())
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
            f"{DETECTION_COUNT_EXPR} AS total",
        )
    )


def burst_alerts(
    records: DataFrame, seconds: int = BURST_SECONDS, threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Return tumbling windows with at least ``threshold`` toxic flags. A post with both flags counts twice."""
    return (
        records.filter(is_toxic())
        .groupBy(window("processed_at", f"{seconds} seconds"))
        .agg(*toxic_count_aggs())
        .selectExpr(
            "window.end AS window_end",
            "'BURST_DETECTED' AS alert_type",
            "hate_count",
            "terruco_count",
            "hate_count + terruco_count AS total_toxic",
            f"{threshold} AS threshold",
            f"{seconds} AS window_seconds",
        )
        .filter("total_toxic >= threshold")
    )


def peaks(windows: DataFrame, chunk_rows: int = _WINDOWS_PER_CHUNK) -> DataFrame:
    """Return trend windows whose total spikes above the moving average, which is row-based and spans time gaps."""
    totals = windows.selectExpr(
        "window_end", "total", "unix_seconds(window_end) AS end_second"
    )
    numbered = with_position(
        totals, [], "end_second", "position", block=period_number("window_end", DAY)
    )
    trailing_window = (
        Window.partitionBy("chunk")
        .orderBy("position")
        .rowsBetween(1 - PEAK_HISTORY_WINDOWS, 0)
    )
    return (
        split_into_overlapping_chunks(
            numbered, "position", chunk_rows, PEAK_HISTORY_WINDOWS - 1
        )
        .withColumns(
            {
                "recent": F.sum("total").over(trailing_window),
                "size": count("*").over(trailing_window),
            }
        )
        .filter(
            f"NOT is_context AND total > {PEAK_MIN_COUNT} AND total * size > {PEAK_FACTOR} * recent"
        )
        .selectExpr(
            "window_end",
            "total AS current_count",
            "round(recent / size, 1) AS average",
            "round(total * size / greatest(recent, size), 1) AS multiplier",
        )
    )
