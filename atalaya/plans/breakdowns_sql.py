"""DuckDB reference queries for :mod:`breakdowns`."""

from atalaya.plans.common_sql import (
    HATE_COUNT,
    IS_POLARIZED,
    POSTS,
    TERRUCO_COUNT,
    SOURCE_OR_UNKNOWN,
    count_where,
    rounded_ratio,
)
from atalaya.plans.reports_sql import PARTY_POSTS
from atalaya.plans.text_analysis_sql import with_topics

TOPIC_TOXICITY_DAILY_SQL = f"""
SELECT processed::date AS report_date, topic, count(*) AS posts, {HATE_COUNT}, {TERRUCO_COUNT},
    avg(toxicity_score) AS avg_toxicity
FROM (SELECT *, unnest(topics) AS topic FROM {with_topics(POSTS)})
WHERE processed IS NOT NULL
GROUP BY ALL
"""

PARTY_SENTIMENT_DAILY_SQL = f"""
SELECT *, {rounded_ratio("100 * negative", "mentions", 2)} AS negativity_rate,
    {rounded_ratio("100 * sum(negative) OVER seven_days", "sum(mentions) OVER seven_days", 2)} AS negativity_rate_7d
FROM (SELECT party, processed::date AS report_date, count(*) AS mentions,
          {count_where("feeling = 'negativo'")} AS negative
      FROM {PARTY_POSTS} WHERE processed IS NOT NULL GROUP BY ALL)
WINDOW seven_days AS (PARTITION BY party ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

POLARIZATION_DAILY_SQL = f"""
SELECT processed::date AS report_date, {SOURCE_OR_UNKNOWN} AS source, count(*) AS posts,
    {count_where("political_classification.label = 'izquierda'")} AS left_posts,
    {count_where("political_classification.label = 'derecha'")} AS right_posts,
    {count_where(IS_POLARIZED)} AS polarized_posts,
    avg(political_classification.polarization_index)
        FILTER (political_classification.label IN ('izquierda', 'derecha')) AS avg_polarization
FROM {POSTS}
WHERE processed IS NOT NULL
GROUP BY 1, 2
"""

DISCRIMINATION_BREAKDOWN_SQL = f"""
WITH posts AS (SELECT * REPLACE ({SOURCE_OR_UNKNOWN} AS source) FROM {POSTS})
SELECT source, category, count(*) AS posts, count(DISTINCT nullif(author, '')) AS authors,
    count(*) / any_value(size) AS share, avg(toxicity_score) AS avg_toxicity
FROM (SELECT *, unnest(list_distinct(discrimination_types)) AS category FROM posts)
JOIN (SELECT source, count(*) AS size FROM posts GROUP BY source) USING (source)
GROUP BY source, category
"""
