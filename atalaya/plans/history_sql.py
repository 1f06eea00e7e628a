"""DuckDB SQL equivalents of the :mod:`history` queries."""

from atalaya.plans.common_sql import POSTS, json_field, parse_timestamp, json_object
from atalaya.plans.text_analysis_sql import with_verdicts

LOAD_CLASSIFIED_LOG_SQL = f"""
SELECT post_id, record_id, source, origin, author, text, is_hate_speech, is_terruco,
    sentiment.label AS sentiment_label, political_classification.polarization_index AS polarization_index,
    discrimination_types, toxicity_score, processed AS processed_at
FROM {POSTS}
"""

ARCHIVED_POSTS_SQL = f"""
SELECT {", ".join(f"{json_field('post', name)} AS {name}" for name in ("post_id", "source", "origin", "author", "text"))},
    try_cast({json_field("post", "is_hate_speech")} AS boolean) AS is_hate_speech,
    try_cast(post -> 'hate_words' AS varchar[]) AS hate_words,
    try_cast({json_field("post", "is_terruco")} AS boolean) AS is_terruco,
    {json_field("post", "sentiment.label")} AS sentiment_label,
    try_cast({json_field("post", "political_classification.scores.izquierda")} AS bigint) AS left_score,
    try_cast({json_field("post", "political_classification.scores.derecha")} AS bigint) AS right_score,
    try_cast({json_field("post", "toxicity_score")} AS double) AS toxicity_score,
    {parse_timestamp(json_field("post", "processed_at"))} AS processed_at
FROM (SELECT {json_object("line")} AS post FROM archive_lines
      WHERE file_path LIKE '%.json' AND file_path NOT LIKE '%.inprogress%')
WHERE post_id IS NOT NULL
"""

_OLD_VERDICTS = f"""(
    SELECT post_id, text, is_hate_speech IS TRUE AS old_hate, is_terruco IS TRUE AS old_terruco,
        needs_review IS TRUE AS old_review, toxicity_score AS old_toxicity
    FROM {POSTS})"""

RECLASSIFY_ARCHIVE_SQL = f"""
SELECT post_id, old_hate, is_hate_speech AS new_hate, old_terruco, is_terruco AS new_terruco,
    old_review, needs_review AS new_review, old_toxicity, toxicity_score AS new_toxicity
FROM {with_verdicts(_OLD_VERDICTS)}
WHERE [old_hate, old_terruco, old_review] != [new_hate, new_terruco, new_review]
"""

REVIEW_QUEUE_SQL = f"""
SELECT post_id, row_number() OVER (ORDER BY toxicity_score DESC NULLS LAST, record_id) AS queue_position,
    author, source, text_preview, hate_words, toxicity_score,
    CASE WHEN author != '' THEN count(*) OVER (PARTITION BY author) END AS author_flagged
FROM {POSTS}
WHERE needs_review
"""
