"""DuckDB SQL equivalents of the :mod:`keywords` queries, except feature vectors, whose hash function DuckDB lacks."""

from atalaya.plans.common_sql import POSTS
from atalaya.wordlists import STOP_WORDS


def explode_words(posts: str, key: str) -> str:
    """Return SQL for one row of ``key`` and ``word`` per word occurrence, excluding stop words."""
    return rf"""(
        FROM (SELECT {key}, unnest(regexp_split_to_array(lower(text), '[\t-\r ]+')) AS word FROM {posts})
        WHERE word != '' AND word NOT IN {STOP_WORDS})"""


HATE_POSTS = f"(FROM {POSTS} WHERE is_hate_speech AND text IS NOT NULL)"
KEYWORD_OCCURRENCES = (
    f"(FROM {explode_words(HATE_POSTS, 'post_id')} WHERE length(word) > 3)"
)

TFIDF_TERMS_SQL = f"""
SELECT *, term_freq * idf AS score
FROM (SELECT *, CASE WHEN doc_freq < 2 THEN 0
                     ELSE ln(((SELECT count(*) FROM {HATE_POSTS}) + 1) / (doc_freq + 1)) END AS idf
      FROM (SELECT word, count(*) AS term_freq, count(DISTINCT post_id) AS doc_freq
            FROM {explode_words(HATE_POSTS, "post_id")} GROUP BY word))
"""

_EDGE_CTES = f"""
used AS MATERIALIZED (SELECT DISTINCT post_id, word FROM {KEYWORD_OCCURRENCES}),
links AS MATERIALIZED (
    SELECT a.word, b.word AS neighbour, count(*) AS weight
    FROM used a JOIN used b ON a.post_id = b.post_id AND a.word != b.word
    GROUP BY ALL HAVING weight >= 2)"""

KEYWORD_GRAPH_RANK_SQL = f"""
WITH RECURSIVE {_EDGE_CTES},
nodes AS MATERIALIZED (SELECT word, sum(weight)::bigint AS degree, count(*) OVER () AS size FROM links GROUP BY word),
ranks AS (
    SELECT 0 AS step, word, degree, 1 / size AS centrality FROM nodes
    UNION ALL
    SELECT step + 1, nodes.word, nodes.degree, 0.15 / size + 0.85 * sum(centrality * weight / ranks.degree)
    FROM ranks JOIN links USING (word) JOIN nodes ON nodes.word = neighbour
    WHERE step < 20
    GROUP BY step, nodes.word, nodes.degree, size)
SELECT word, degree, centrality FROM ranks WHERE step = 20
"""

KEYWORD_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGE_CTES},
frequency AS (SELECT word, count(*) AS posts FROM used GROUP BY word),
tied AS MATERIALIZED (
    SELECT links.word, neighbour
    FROM links JOIN frequency a ON a.word = links.word JOIN frequency b ON b.word = neighbour
    WHERE 5 * weight >= a.posts + b.posts - weight),
reach AS (
    SELECT word, word AS other FROM tied
    UNION
    SELECT neighbour, other FROM reach JOIN tied USING (word))
SELECT word, component, component_size, "ties"
FROM (SELECT word, min(other) AS component, count(DISTINCT other) AS component_size FROM reach GROUP BY word)
JOIN (SELECT word, count(*) AS "ties" FROM tied GROUP BY word) USING (word)
"""
