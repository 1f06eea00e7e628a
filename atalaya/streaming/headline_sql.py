"""DuckDB SQL query that reproduces the history of the headline metrics."""

from atalaya.plans.common_sql import rounded_ratio, to_utc
from atalaya.plans.latency_sql import HISTORY_P95
from atalaya.streaming.latency_sql import MESSAGE_LATENCIES
from atalaya.streaming.suite_sql import DETECTED_RECORDS
from atalaya.streaming.trends_sql import peaks, trend_windows


def _latest_fresh_updates(
    updates: str, time_column: str, ttl_seconds: int, tiebreaker: str
) -> str:
    """Build a subquery that selects the latest unexpired update for each ``as_of`` minute."""
    return f"""(
        FROM (SELECT *, date_trunc('minute', {time_column}) + to_minutes(unnest(range(6))) AS as_of FROM {updates})
        WHERE as_of >= {time_column} AND as_of < {time_column} + to_seconds({ttl_seconds})
        QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY {time_column} DESC, {tiebreaker} DESC) = 1)"""


STREAM_HEADLINE_EXPIRY_SQL = f"""
WITH windows AS MATERIALIZED ({trend_windows(DETECTED_RECORDS)}),
latencies AS (
    SELECT message_id, topic, partition_no, {to_utc("received_at")} AS received, violations,
        {rounded_ratio("list_sum(history)", "len(history)", 2)} AS mean, {HISTORY_P95} AS p95
    FROM (SELECT *, list(latency_ms) OVER (lane ROWS 999 PRECEDING) AS history,
              count(*) FILTER (latency_ms > 2000) OVER (lane ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS violations
          FROM {MESSAGE_LATENCIES} WINDOW lane AS (PARTITION BY topic, partition_no ORDER BY message_id)))
SELECT as_of, topic, partition_no, coalesce(mean, 0) AS avg_latency_ms, coalesce(p95, 0) AS p95_latency_ms,
    coalesce(violations, 0) AS sla_violations, trend.window_end, total AS window_total, peak.window_end AS peak_end,
    current_count AS peak_total
FROM {_latest_fresh_updates("latencies", "received", 60, "message_id")}
    FULL JOIN {_latest_fresh_updates("windows", "window_end", 120, "total")} trend USING (as_of)
    FULL JOIN {_latest_fresh_updates(f"({peaks('windows')})", "window_end", 300, "average")} peak USING (as_of)
"""
