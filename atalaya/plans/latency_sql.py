"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`latency`."""

from atalaya.plans.common_sql import (
    SOURCE_OR_UNKNOWN,
    parse_timestamp,
    latency,
    to_epoch_millis,
    rounded_ratio,
)

_LATENCIES = f"(SELECT msg_id, {SOURCE_OR_UNKNOWN} AS source, {latency('sent_at')}::double AS latency_ms FROM raw_posts)"

# Computes p95 over a list column named "history", which must hold latencies ordered oldest first.
HISTORY_P95 = "CASE WHEN len(history) > 20 THEN list_sort(history)[len(history) * 95 // 100 + 1] ELSE history[-1] END"

POST_LATENCY_SQL = f"""
SELECT msg_id, {parse_timestamp("sent_at")} IS NOT NULL AS has_event_time,
    coalesce({to_epoch_millis(parse_timestamp("sent_at"))}, 0) AS event_ms, {latency("sent_at")}::double AS latency_ms
FROM raw_posts
"""

ROLLING_LATENCY_SQL = f"""
SELECT msg_id, source, latency_ms, {rounded_ratio("list_sum(history)", "len(history)", 2)} AS avg_latency_ms,
    {HISTORY_P95} AS p95_latency_ms
FROM (SELECT *, list(latency_ms) OVER (PARTITION BY source ORDER BY msg_id ROWS 999 PRECEDING) AS history
      FROM {_LATENCIES})
"""

SLA_RUNNING_COUNTS_SQL = f"""
SELECT *, {rounded_ratio("100 * sla_violations", "processed", 2)} AS sla_violation_rate
FROM (SELECT *, latency_ms > 2000 AS is_violation, row_number() OVER so_far AS processed,
          count(*) FILTER (is_violation) OVER so_far - is_violation::int AS sla_violations
      FROM {_LATENCIES}
      WINDOW so_far AS (PARTITION BY source ORDER BY msg_id))
"""

LATE_ARRIVALS_SQL = f"""
SELECT *, (epoch_us(watermark) - epoch_us(event_time)) // 1000 AS behind_ms
FROM (SELECT *, max(event_time) OVER earlier - INTERVAL 5 SECONDS AS watermark
      FROM (SELECT msg_id, post_id, source, {parse_timestamp("sent_at")} AS event_time FROM raw_posts)
      WINDOW earlier AS (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE event_time < watermark
"""
