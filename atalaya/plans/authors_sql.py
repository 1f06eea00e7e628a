"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`authors`."""

from atalaya.plans.common_sql import (
    POSTS,
    TIMED_RECORDS,
    from_epoch_seconds,
    count_where,
    to_millionths,
    period,
    rounded_ratio,
)
from atalaya.streaming.trends_sql import STREAM_BURST_ALERTS_SQL

# 0.4 * mean toxicity + (0.35 * hate_posts + 0.25 * terruco_posts) / total_posts, over a common denominator.
_RISK_SCORE = rounded_ratio(
    f"""40 * sum({to_millionths("toxicity_score")}) * total_posts
        + 1000000::hugeint * count(toxicity_score) * (35 * hate_posts + 25 * terruco_posts)""",
    "100000000::hugeint * count(toxicity_score) * total_posts",
    3,
)

UNRANKED_PROFILES_SQL = f"""
SELECT author, count(*) AS total_posts, {count_where("is_hate_speech")} AS hate_posts,
    {count_where("is_terruco")} AS terruco_posts, avg(toxicity_score) AS avg_toxicity,
    max(toxicity_score) AS max_toxicity, count(DISTINCT source) AS platforms_used,
    min(processed) AS first_seen, max(processed) AS last_seen, {_RISK_SCORE} AS risk_score
FROM {POSTS}
WHERE author != ''
GROUP BY author
"""

AUTHOR_PROFILES_SQL = f"""
SELECT *, rank() OVER (ORDER BY risk_score DESC NULLS LAST) AS risk_rank FROM ({UNRANKED_PROFILES_SQL})
"""

BURST_TOP_AUTHORS_SQL = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY author_toxic DESC, author)::int AS author_rank,
    author, author_toxic, total_toxic, author_toxic / total_toxic AS share
FROM (SELECT {from_epoch_seconds(period("processed", 30) + " + 30")} AS window_end, author,
          {count_where("is_hate_speech")} + {count_where("is_terruco")} AS author_toxic
      FROM {TIMED_RECORDS} WHERE author != '' GROUP BY ALL)
JOIN ({STREAM_BURST_ALERTS_SQL}) USING (window_end)
WHERE author_toxic > 0
QUALIFY author_rank <= 3
"""
