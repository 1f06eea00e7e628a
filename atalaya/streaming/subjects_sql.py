"""DuckDB SQL equivalents of the final results of :mod:`subjects`."""

from atalaya.plans.common_sql import to_utc
from atalaya.plans.text_analysis_sql import with_topics
from atalaya.streaming.detector_sql import READABLE_POSTS

STREAM_TOPIC_CLASSIFIER_SQL = f"""
SELECT message_id, post_id, topics, processed_at AS classified_at FROM {with_topics(READABLE_POSTS)}
"""

STREAM_TOPIC_RECENT_SQL = f"""
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY received_at DESC, msg_id DESC)::int AS recency, msg_id,
    left(coalesce(text, ''), 80) AS preview, coalesce(source, '') AS source, {to_utc("received_at")} AS received_at
FROM (SELECT *, unnest(topics) AS topic FROM {with_topics("raw_posts")})
QUALIFY recency <= 20
"""
