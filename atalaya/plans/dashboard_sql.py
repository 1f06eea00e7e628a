"""DuckDB SQL equivalents of the :mod:`dashboard` queries."""

from atalaya.plans.common_sql import (
    IS_DISCRIMINATORY,
    IS_POLARIZED,
    TIMED_RECORDS,
    from_epoch_seconds,
    count_where,
    period,
    rounded_ratio,
    rounded_mean,
)
from atalaya.plans.latency_sql import HISTORY_P95
from atalaya.plans.text_analysis_sql import CLASSIFY_TOPICS_SQL
from atalaya.streaming.counters_sql import STREAM_RUNNING_TOTALS_SQL
from atalaya.streaming.latency_sql import STREAM_SLA_ALERTS_SQL
from atalaya.streaming.trends_sql import (
    STREAM_BURST_ALERTS_SQL,
    STREAM_TREND_COUNTER_SQL,
)

METRICS_SNAPSHOT_SQL = f"""
WITH latencies AS (
    SELECT latency_ms, row_number() OVER (ORDER BY record_id DESC) AS age FROM classified_posts
    WHERE latency_ms IS NOT NULL),
closed AS (
    FROM ({STREAM_TREND_COUNTER_SQL}) WHERE window_end <= (SELECT max(processed) FROM {TIMED_RECORDS})
    ORDER BY window_end DESC LIMIT 1)
SELECT *,
    coalesce((SELECT {rounded_mean("latency_ms", 2)} FROM latencies WHERE age <= 1000), 0) AS avg_latency_ms,
    coalesce((SELECT {HISTORY_P95}
              FROM (SELECT list(latency_ms ORDER BY age DESC) AS history FROM latencies WHERE age <= 1000)), 0)
        AS p95_latency_ms,
    (SELECT count(*) FROM latencies WHERE age > 1 AND latency_ms > 2000) AS sla_violations,
    (SELECT window_end FROM closed) AS window_end, (SELECT total FROM closed) AS window_total
FROM ({STREAM_RUNNING_TOTALS_SQL})
"""

TOPIC_BOARD_SQL = f"""
SELECT topic, board_position, count(msg_id) AS posts
FROM (VALUES ('politica', 1), ('economia', 2), ('seguridad', 3), ('corrupcion', 4), ('derechos_humanos', 5),
             ('medioambiente', 6), ('educacion', 7), ('otros', 8)) board (topic, board_position)
LEFT JOIN (SELECT msg_id, unnest(topics) AS topic FROM ({CLASSIFY_TOPICS_SQL})) USING (topic)
GROUP BY ALL
"""

ALERT_BOARD_SQL = f"""
SELECT alert_type, row_number() OVER (ORDER BY window_end DESC)::int AS recency, window_end AS alerted_at, total_toxic,
    NULL AS post_id, NULL AS latency_ms
FROM ({STREAM_BURST_ALERTS_SQL}) QUALIFY recency <= 10
UNION ALL
SELECT alert_type, row_number() OVER (ORDER BY alerted_at DESC, message_id DESC)::int AS recency, alerted_at, NULL,
    post_id, latency_ms
FROM ({STREAM_SLA_ALERTS_SQL}) QUALIFY recency <= 10
"""

_SERIES = ("total", "hate", "terruco", "discrim", "political")

_BUCKET_COUNTS = f"""(
    WITH records AS (SELECT *, {period("processed", 1)} AS tick FROM {TIMED_RECORDS}),
    buckets AS (
        SELECT *, (SELECT max(tick) FROM records) - 1 - (points - point) * bucket_seconds AS end_tick
        FROM (SELECT *, unnest(generate_series(1, points)) AS point
              FROM (VALUES (10, 1, 10), (60, 2, 30), (300, 8, 37)) charts (window_seconds, bucket_seconds, points)))
    SELECT buckets.*, count(tick) AS total, {count_where("is_hate_speech")} AS hate,
        {count_where("is_terruco")} AS terruco, {count_where(IS_DISCRIMINATORY)} AS discrim,
        {count_where(IS_POLARIZED)} AS political
    FROM buckets LEFT JOIN records ON tick >= end_tick - bucket_seconds AND tick < end_tick
    WHERE end_tick IS NOT NULL
    GROUP BY ALL)"""

TIMELINE_SERIES_SQL = f"""
SELECT window_seconds, {from_epoch_seconds("end_tick")} AS point_time, bucket_seconds,
    {", ".join(f"{rounded_ratio(series, 'bucket_seconds', 1)} AS {series}" for series in _SERIES)}
FROM {_BUCKET_COUNTS}
"""

TIMELINE_TREND_SQL = f"""
WITH counts AS (SELECT *, (20 * total + bucket_seconds) // (2 * bucket_seconds) AS tenths FROM {_BUCKET_COUNTS})
SELECT window_seconds, series,
    sum(amount) FILTER (point <= points // 2)::bigint AS first_half,
    sum(amount) FILTER (point > points // 2)::bigint AS second_half,
    coalesce({rounded_ratio("100 * (second_half - first_half)", "first_half", 1)}, 100 * sign(second_half)) AS change_pct,
    {rounded_ratio("sum(tenths) FILTER (point > points - 3)", "30", 0)}::bigint AS current_rate
FROM (UNPIVOT counts ON {", ".join(_SERIES)} INTO NAME series VALUE amount)
GROUP BY window_seconds, series
"""
