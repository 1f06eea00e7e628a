"""DuckDB reference query for the dashboard's batch panel."""

from atalaya.plans import reports_sql
from atalaya.plans.common_sql import POSTS, rounded_mean
from atalaya.plans.keywords_sql import HATE_POSTS

BATCH_SUMMARY_SQL = f"""
WITH history AS ({reports_sql.HISTORICAL_REPORT_SQL}),
overall AS (FROM history WHERE section = 'overall'),
terms AS ({reports_sql.COOCCURRENCE_REPORT_SQL}),
parties AS ({reports_sql.PARTY_SENTIMENT_REPORT_SQL})
SELECT 'historical' AS report, 'total_records' AS metric, '' AS item, total::double AS amount FROM overall
UNION ALL SELECT 'historical', 'hate_total', '', hate_count FROM overall
UNION ALL SELECT 'historical', 'terruco_total', '', terruco_count FROM overall
UNION ALL SELECT 'historical', 'avg_toxicity', '', coalesce({rounded_mean("toxicity_score", 3)}, 0) FROM {POSTS}
UNION ALL SELECT 'historical', 'source', bucket, total FROM history WHERE section = 'source'
UNION ALL SELECT 'tfidf', 'hate_docs', '', count(*) FROM {HATE_POSTS}
UNION ALL SELECT 'tfidf', 'keyword', word, occurrences FROM ({reports_sql.KEYWORD_REPORT_SQL}) WHERE word_rank <= 18
UNION ALL SELECT 'graph', 'n_nodes', '', count(*) FROM terms WHERE element = 'node'
UNION ALL SELECT 'graph', 'n_edges', '', count(*) FROM terms WHERE element = 'edge'
UNION ALL (SELECT 'graph', 'edge', word1 || '|' || word2, weight FROM terms WHERE element = 'edge'
           ORDER BY weight DESC, word1, word2 LIMIT 8)
UNION ALL SELECT 'sentiment', 'total_mentions', '', coalesce(sum(total_mentions), 0) FROM parties
UNION ALL SELECT 'sentiment', 'party', party, avg_toxicity FROM parties
UNION ALL SELECT 'users', 'total_users', '', count(DISTINCT author) FROM {POSTS} WHERE author != ''
UNION ALL (SELECT 'users', 'author', author, risk_score FROM ({reports_sql.AUTHOR_RISK_REPORT_SQL})
           ORDER BY risk_score DESC, author LIMIT 10)
"""
