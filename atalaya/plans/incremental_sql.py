"""DuckDB SQL equivalent of the :mod:`incremental` daily table after the entire log has been merged.

The equivalent for the profile table is ``authors_sql.UNRANKED_PROFILES_SQL``.
"""

from atalaya.plans.common_sql import HATE_COUNT, POSTS

DAILY_TREND_SQL = f"""
SELECT processed::date AS report_date, count(*) AS total, {HATE_COUNT}, avg(toxicity_score) AS avg_toxicity
FROM {POSTS}
WHERE processed IS NOT NULL
GROUP BY ALL
"""
