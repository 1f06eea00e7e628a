"""DuckDB SQL for the row count and summary metric of each output of the five streaming jobs."""

from atalaya.plans.common_sql import count_where
from atalaya.streaming.detector_sql import STREAM_HATE_DETECTOR_SQL
from atalaya.streaming.latency_sql import STREAM_SLA_ALERTS_SQL
from atalaya.streaming.subjects_sql import STREAM_TOPIC_CLASSIFIER_SQL
from atalaya.streaming.trends_sql import burst_alerts, trend_windows

DETECTED_RECORDS = f"""(
    SELECT *, processed_at AS processed, struct_pack(polarization_index) AS political_classification
    FROM ({STREAM_HATE_DETECTOR_SQL}))"""

RUN_STREAMING_JOBS_SQL = f"""
WITH detected AS MATERIALIZED {DETECTED_RECORDS}
SELECT 'classified' AS output_name, count(*) AS records, {count_where("is_hate_speech")} AS measure FROM detected
UNION ALL SELECT 'trend_windows', count(*), coalesce(sum(total), 0)::bigint FROM ({trend_windows("detected")})
UNION ALL SELECT 'burst_alerts', count(*), coalesce(sum(total_toxic), 0)::bigint FROM ({burst_alerts("detected")})
UNION ALL SELECT 'sla_alerts', count(*), coalesce(sum(latency_ms), 0)::bigint FROM ({STREAM_SLA_ALERTS_SQL})
UNION ALL SELECT 'topic_events', count(*), coalesce(sum(len(topics)), 0)::bigint FROM ({STREAM_TOPIC_CLASSIFIER_SQL})
"""
