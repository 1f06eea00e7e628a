"""DuckDB SQL equivalents of the final results of :mod:`trends`."""

from atalaya.plans.common_sql import (
    HATE_COUNT,
    IS_DISCRIMINATORY,
    IS_POLARIZED,
    TERRUCO_COUNT,
    TIMED_RECORDS,
    from_epoch_seconds,
    count_where,
    period,
    rounded_ratio,
)


def explode_sliding_windows(relation: str, time_column: str) -> str:
    """Return a subquery that explodes each record into the six sliding windows that contain it."""
    return f"""(
        SELECT *, {from_epoch_seconds("first_second")} AS window_start, {from_epoch_seconds("first_second + 60")} AS window_end
        FROM (SELECT *, {period(time_column, 10)} - unnest([0, 10, 20, 30, 40, 50]) AS first_second FROM {relation}))"""


def trend_windows(relation: str) -> str:
    return f"""
        SELECT window_start, window_end, {HATE_COUNT}, {TERRUCO_COUNT},
            {count_where(IS_DISCRIMINATORY)} AS discrimination_count, {count_where(IS_POLARIZED)} AS political_count,
            hate_count + terruco_count + discrimination_count + political_count AS total
        FROM {explode_sliding_windows(relation, "processed")}
        GROUP BY window_start, window_end"""


def burst_alerts(relation: str) -> str:
    return f"""
        SELECT {from_epoch_seconds(period("processed", 30) + " + 30")} AS window_end, 'BURST_DETECTED' AS alert_type,
            {HATE_COUNT}, {TERRUCO_COUNT}, hate_count + terruco_count AS total_toxic, 5 AS threshold,
            30 AS window_seconds
        FROM {relation}
        GROUP BY window_end
        HAVING total_toxic >= 5"""


def peaks(windows: str) -> str:
    return f"""
        SELECT window_end, total AS current_count, {rounded_ratio("list_sum(recent)", "len(recent)", 1)} AS average,
            {rounded_ratio("total * len(recent)", "greatest(list_sum(recent), len(recent))", 1)} AS multiplier
        FROM (SELECT *, list(total) OVER (ORDER BY window_end ROWS 11 PRECEDING) AS recent FROM {windows})
        WHERE total > 5 AND total > 2 * list_avg(recent)"""


STREAM_TREND_COUNTER_SQL = trend_windows(TIMED_RECORDS)
STREAM_BURST_ALERTS_SQL = burst_alerts(TIMED_RECORDS)
STREAM_PEAK_DETECTOR_SQL = peaks(f"({STREAM_TREND_COUNTER_SQL})")
