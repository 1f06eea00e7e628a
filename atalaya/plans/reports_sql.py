"""DuckDB SQL queries that reproduce the result rows of the five :mod:`reports`."""

from atalaya.plans.authors_sql import AUTHOR_PROFILES_SQL
from atalaya.plans.common_sql import (
    HATE_COUNT,
    POSTS,
    TERRUCO_COUNT,
    count_where,
    rounded_ratio,
    rounded_mean,
)
from atalaya.plans.keywords_sql import HATE_POSTS, KEYWORD_OCCURRENCES

_COUNTS = f"count(*) AS total, {HATE_COUNT}, {TERRUCO_COUNT}"

HISTORICAL_REPORT_SQL = f"""
WITH posts AS {POSTS}
SELECT 'overall' AS section, 'all' AS bucket, {_COUNTS}, coalesce(avg(toxicity_score), 0) AS avg_toxicity FROM posts
UNION ALL SELECT 'source', source, {_COUNTS}, avg(toxicity_score) FROM posts GROUP BY 2
UNION ALL SELECT 'day', strftime(processed, '%Y-%m-%d'), {_COUNTS}, avg(toxicity_score) FROM posts GROUP BY 2
UNION ALL SELECT 'hour', strftime(processed, '%H'), {_COUNTS}, avg(toxicity_score) FROM posts GROUP BY 2
"""

KEYWORD_REPORT_SQL = f"""
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::int AS word_rank, count(*) AS occurrences,
    (SELECT count(*) FROM {POSTS}) AS corpus_size, (SELECT count(*) FROM {HATE_POSTS}) AS hate_docs
FROM {KEYWORD_OCCURRENCES}
GROUP BY word
QUALIFY word_rank <= 50
"""

COOCCURRENCE_REPORT_SQL = f"""
WITH found AS (
    SELECT DISTINCT post_id, term FROM {POSTS} JOIN lexicon ON kind = 'target' AND contains(lower(text), term)),
pairs AS (
    SELECT a.term AS word1, b.term AS word2, count(*) AS weight
    FROM found a JOIN found b ON a.post_id = b.post_id AND a.term != b.term GROUP BY ALL)
SELECT 'edge' AS element, * FROM pairs WHERE word1 < word2
UNION ALL SELECT 'node', word1, '', sum(weight)::bigint FROM pairs GROUP BY word1
"""

PARTY_POSTS = f"""(
    SELECT DISTINCT post_id, lexicon.label AS party, sentiment.label AS feeling, toxicity_score, processed
    FROM {POSTS} JOIN lexicon ON kind = 'party' AND contains(lower(text), term))"""

PARTY_SENTIMENT_REPORT_SQL = f"""
SELECT party, count(*) AS total_mentions, {count_where("feeling = 'positivo'")} AS positive,
    {count_where("feeling = 'negativo'")} AS negative, {count_where("feeling = 'neutro'")} AS neutral,
    {rounded_mean("toxicity_score", 3)} AS avg_toxicity,
    {rounded_ratio("100 * negative", "total_mentions", 2)} AS negativity_rate
FROM {PARTY_POSTS}
GROUP BY party
"""

AUTHOR_RISK_REPORT_SQL = f"""
FROM (SELECT *, count(*) OVER () AS total_users FROM ({AUTHOR_PROFILES_SQL}))
WHERE risk_score > 0.4
ORDER BY risk_score DESC, author
LIMIT 100
"""
