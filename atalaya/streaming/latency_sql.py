"""DuckDB SQL equivalents of the final results of :mod:`latency`."""

from atalaya.plans.common_sql import (
    MESSAGES,
    json_field,
    latency,
    rounded_ratio,
    to_utc,
)
from atalaya.plans.latency_sql import HISTORY_P95

MESSAGE_LATENCIES = f"(SELECT *, {latency(json_field('post', 'timestamp'))}::double AS latency_ms FROM {MESSAGES})"

STREAM_SLA_ALERTS_SQL = f"""
SELECT message_id, 'SLA_VIOLATION' AS alert_type, coalesce({json_field("post", "post_id")}, '') AS post_id, latency_ms,
    2000 AS sla_ms, {to_utc("received_at")} AS alerted_at
FROM {MESSAGE_LATENCIES}
WHERE latency_ms > 2000
"""

STREAM_LATENCY_MONITOR_SQL = f"""
SELECT topic, partition_no, {rounded_ratio("list_sum(history)", "len(history)", 2)} AS avg_latency_ms,
    {HISTORY_P95} AS p95_latency_ms, history[-1] AS last_latency_ms, len(latencies) AS processed,
    len([ms FOR ms IN array_pop_back(latencies) IF ms > 2000]) AS sla_violations,
    {rounded_ratio("100 * sla_violations", "processed", 2)} AS sla_violation_rate
FROM (SELECT *, latencies[greatest(len(latencies) - 999, 1):] AS history
      FROM (SELECT topic, partition_no, list(latency_ms ORDER BY message_id) AS latencies
            FROM {MESSAGE_LATENCIES} GROUP BY ALL))
"""
