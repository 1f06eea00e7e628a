"""DuckDB SQL queries that reproduce the final results of :mod:`counters`."""

from atalaya.plans.common_sql import (
    HATE_COUNT,
    IS_DISCRIMINATORY,
    IS_POLARIZED,
    TERRUCO_COUNT,
    TIMED_RECORDS,
    SOURCE_OR_UNKNOWN,
    from_epoch_seconds,
    count_where,
    period,
    rounded_ratio,
)
from atalaya.streaming.trends_sql import STREAM_BURST_ALERTS_SQL

_SECOND = from_epoch_seconds(period("processed", 1))
_MINUTE = from_epoch_seconds(period("processed", 60))

STREAM_RUNNING_TOTALS_SQL = f"""
SELECT count(*) AS total_processed, {HATE_COUNT}, {TERRUCO_COUNT},
    {count_where(IS_DISCRIMINATORY)} AS discrimination_count,
    {rounded_ratio("100 * hate_count", "greatest(total_processed, 1)", 2)} AS hate_rate,
    {rounded_ratio("100 * terruco_count", "greatest(total_processed, 1)", 2)} AS terruco_rate
FROM classified_posts
"""

STREAM_SOURCE_VOLUME_SQL = f"""
SELECT 'source' AS dimension, {SOURCE_OR_UNKNOWN} AS name, count(*) AS posts FROM classified_posts GROUP BY 2
UNION ALL SELECT 'origin', origin, count(*) FROM classified_posts WHERE origin != '' GROUP BY 2
"""

STREAM_THROUGHPUT_PER_MINUTE_SQL = f"""
SELECT {_MINUTE} AS minute_start, count(*) AS posts FROM {TIMED_RECORDS} GROUP BY 1
"""

STREAM_RATE_PER_SECOND_SQL = f"""
SELECT {_SECOND} AS second_start, count(*) AS total, {count_where("is_hate_speech")} AS hate,
    {count_where("is_terruco")} AS terruco, {count_where(IS_DISCRIMINATORY)} AS discrim,
    {count_where(IS_POLARIZED)} AS political
FROM {TIMED_RECORDS}
GROUP BY 1
"""

STREAM_COUNTER_EXPIRY_SQL = f"""
WITH records AS {TIMED_RECORDS},
entries AS (
    SELECT 'second' AS kind, {_SECOND} AS bucket_start, count(*) AS amount, max(processed) AS updated_at,
        400 AS lifetime
    FROM records GROUP BY 2
    UNION ALL SELECT 'minute', {_MINUTE}, count(*), max(processed), 120 FROM records GROUP BY 2
    UNION ALL (SELECT 'latest_alert', window_end - INTERVAL 30 SECONDS, total_toxic, window_end, 300
               FROM ({STREAM_BURST_ALERTS_SQL}) WHERE window_end <= (SELECT max(processed) FROM records)
               ORDER BY window_end DESC LIMIT 1))
SELECT kind, bucket_start, amount, updated_at, updated_at + to_seconds(lifetime) AS expires_at
FROM entries
WHERE expires_at > (SELECT max(processed) FROM records)
"""

STREAM_LIVE_FEED_SQL = """
SELECT record_id, row_number() OVER (ORDER BY record_id DESC)::int AS feed_position, feed_position <= 20 AS shown,
    text_preview, toxicity_score, discrimination_types, is_terruco, source, origin, processed_at
FROM classified_posts
WHERE is_hate_speech OR is_terruco
QUALIFY feed_position <= 100
"""
