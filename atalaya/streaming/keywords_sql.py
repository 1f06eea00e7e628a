"""DuckDB SQL for the top TF-IDF words of each post."""

from atalaya.plans.keywords_sql import TFIDF_TERMS_SQL, explode_words

STREAM_TFIDF_KEYWORDS_SQL = f"""
SELECT msg_id, row_number() OVER (PARTITION BY msg_id ORDER BY weight DESC, word)::int AS word_rank, word, weight
FROM (SELECT msg_id, word, count(*) * idf AS weight
      FROM {explode_words("raw_posts", "msg_id")} JOIN ({TFIDF_TERMS_SQL}) USING (word)
      GROUP BY msg_id, word, idf)
WHERE weight > 0
QUALIFY word_rank <= 3
"""
