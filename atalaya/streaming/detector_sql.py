"""DuckDB SQL queries that reproduce the final results of :mod:`detector`."""

from atalaya.plans.common_sql import (
    HATE_COUNT,
    MESSAGES,
    TERRUCO_COUNT,
    count_where,
    json_field,
    latency,
    to_utc,
)
from atalaya.plans.text_analysis_sql import VERDICT_COLUMNS, with_verdicts

_DEFAULTS = {"post_id": "", "source": "unknown", "origin": "", "author": "", "text": ""}

READABLE_POSTS = f"""(
    SELECT message_id,
        {", ".join(f"coalesce({json_field('post', name)}, '{default}') AS {name}" for name, default in _DEFAULTS.items())},
        {to_utc("received_at")} AS processed_at, {latency(json_field("post", "timestamp"))}::double AS latency_ms
    FROM {MESSAGES} WHERE post IS NOT NULL)"""

STREAM_HATE_DETECTOR_SQL = f"""
SELECT message_id, {", ".join(_DEFAULTS)}, {VERDICT_COLUMNS}, processed_at, latency_ms
FROM {with_verdicts(READABLE_POSTS)}
"""

RAW_TO_DAILY_REPORT_SQL = f"""
SELECT processed_at::date AS report_date, source, count(*) AS total, {HATE_COUNT}, {TERRUCO_COUNT},
    {count_where("needs_review")} AS review_count, avg(toxicity_score) AS avg_toxicity
FROM (FROM ({STREAM_HATE_DETECTOR_SQL}) QUALIFY message_id = min(message_id) OVER (PARTITION BY post_id))
GROUP BY ALL
"""

RECONCILED_OUTPUTS_SQL = f"""
SELECT topic, partition_no, count(text) AS archived, count(text) AS published, count(text) AS counted, {HATE_COUNT},
    count(*) - count(text) AS rejected
FROM raw_messages LEFT JOIN ({STREAM_HATE_DETECTOR_SQL}) USING (message_id)
GROUP BY ALL
"""
