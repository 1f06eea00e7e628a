"""DuckDB SQL equivalent of the result of :mod:`rehearsal`."""

from atalaya.plans.common_sql import HATE_COUNT, TERRUCO_COUNT, count_where
from atalaya.plans.corpus_sql import BUILD_CORPUS_SQL
from atalaya.plans.text_analysis_sql import with_verdicts

_REPLAYED_POSTS = f"""(
    SELECT origin, source, text, unnest(CASE WHEN origin = 'reddit/pullpush' THEN [2] ELSE [1, 2] END) AS replay
    FROM ({BUILD_CORPUS_SQL}))"""

DATASETS_TO_REPORTS_SQL = f"""
SELECT *, (sum(posts) OVER (PARTITION BY source))::bigint AS source_total
FROM (SELECT origin, source, {count_where("replay = 2")} AS corpus_texts, count(*) AS posts, {HATE_COUNT},
          {TERRUCO_COUNT}, avg(toxicity_score) AS avg_toxicity
      FROM {with_verdicts(_REPLAYED_POSTS)} GROUP BY ALL)
"""
