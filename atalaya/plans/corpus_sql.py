"""DuckDB SQL equivalents of the :mod:`corpus` queries."""

from atalaya.plans.cleaning_sql import IS_SPANISH, truncate_text
from atalaya.plans.common_sql import normalize_whitespace

UNIFY_DATASETS_SQL = """
SELECT spec_id, row_id, row_index,
    CASE text_column WHEN 'text' THEN text WHEN 'headline' THEN headline WHEN 'summary' THEN summary
        ELSE test_case END AS text,
    source, dataset AS origin,
    coalesce(CASE label_column WHEN 'label' THEN label WHEN 'label_name' THEN label_name
        WHEN 'label_gold' THEN label_gold END, '') AS label
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, split_name ORDER BY row_id) - 1 AS row_index FROM dataset_rows)
JOIN dataset_specs USING (dataset, split_name)
WHERE text_column IN ('text', 'headline', 'summary', 'test_case')
"""

CORPUS_CANDIDATES_SQL = f"""
SELECT *, md5(lower(text)) AS digest, regexp_extract(origin, '[^/]*$') || '_' || left(digest, 12) AS corpus_id
FROM (SELECT * REPLACE ({truncate_text("text")} AS text)
      FROM (SELECT * REPLACE ({normalize_whitespace("text")} AS text) FROM ({UNIFY_DATASETS_SQL}))
      WHERE length(text) >= 12)
WHERE {IS_SPANISH}
"""

REDDIT_CORPUS_RECORDS_SQL = f"""
SELECT 'reddit_' || coalesce(comment_id, left(md5(lower(text)), 10)) AS corpus_id, text, 'reddit' AS source,
    coalesce(author, 'unknown') AS author, 'reddit/pullpush' AS origin, '' AS label, queried_subreddit AS subreddit
FROM (SELECT *, {normalize_whitespace("body")} AS text FROM reddit_comments)
WHERE length(text) >= 15 AND {IS_SPANISH}
QUALIFY row_number() OVER (PARTITION BY lower(text) ORDER BY fetch_id) = 1
"""

BUILD_CORPUS_SQL = f"""
WITH kept AS (
    SELECT corpus_id, text, source, 'user_' || (1000 + ('0x' || left(digest, 6))::bigint % 900000) AS author,
        origin, label,
        CASE WHEN source = 'reddit' THEN ['peru', 'PeruPolitica', 'LatinAmerica'][row_index % 3 + 1] END AS subreddit
    FROM ({CORPUS_CANDIDATES_SQL})
    QUALIFY row_number() OVER (PARTITION BY digest ORDER BY spec_id, row_index) = 1)
FROM kept
UNION ALL
FROM ({REDDIT_CORPUS_RECORDS_SQL}) WHERE lower(text) NOT IN (SELECT lower(text) FROM kept)
"""

CORPUS_SUMMARY_SQL = f"""
WITH origins AS (
    SELECT origin, offered, coalesce(kept, 0) AS kept
    FROM (SELECT origin, count(*) AS offered FROM ({UNIFY_DATASETS_SQL}) GROUP BY origin
          UNION ALL SELECT 'reddit/pullpush', count(DISTINCT fetch_id) FROM reddit_comments)
    LEFT JOIN (SELECT origin, count(*) AS kept FROM ({BUILD_CORPUS_SQL}) GROUP BY origin) USING (origin))
FROM origins
UNION ALL SELECT 'TOTAL', sum(offered)::bigint, sum(kept)::bigint FROM origins
"""

EXPORT_REDDIT_BULK_SQL = """
SELECT DISTINCT ON (fetch_id) fetch_id, comment_id AS corpus_id, body AS text, 'reddit' AS source,
    coalesce(author, '') AS author, queried_subreddit AS subreddit, coalesce(score, 0) AS score
FROM reddit_comments
WHERE comment_id IS NOT NULL AND body != '' AND body != '[deleted]'
"""
