"""DuckDB reference queries for :mod:`cleaning`. HTML cleaning is omitted because DuckDB cannot decode HTML entities."""

from atalaya.plans.common_sql import normalize_whitespace
from atalaya.wordlists import ENGLISH_MARKERS, SPANISH_MARKERS


def truncate_text(text: str) -> str:
    truncated = f"regexp_replace(left({text}, 597), ' [^ ]*$', '') || '…'"
    return f"(CASE WHEN length({text}) > 600 THEN {truncated} ELSE {text} END)"


def _count_markers(markers: tuple[str, ...]) -> str:
    return f"len([m FOR m IN {list(markers)} IF contains(' ' || lower(coalesce(text, '')) || ' ', m)])::int"


IS_SPANISH = f"{_count_markers(SPANISH_MARKERS)} >= greatest(2, {_count_markers(ENGLISH_MARKERS)})"

SHORTEN_TEXTS_SQL = f"""
SELECT doc_id, {truncate_text("text")} AS short_text, length(text) > 600 AS was_cut
FROM (SELECT doc_id, {normalize_whitespace("coalesce(text, '')")} AS text FROM documents)
"""

SPANISH_FILTER_SQL = f"""
SELECT msg_id, {_count_markers(SPANISH_MARKERS)} AS spanish_markers, {_count_markers(ENGLISH_MARKERS)} AS english_markers,
       {IS_SPANISH} AS is_spanish
FROM raw_posts
"""

DEDUP_BY_TEXT_SQL = f"""
SELECT md5(lower(text)) AS text_hash, msg_id, source, text, count(*) OVER same_text AS copies
FROM (SELECT msg_id, source, {normalize_whitespace("text")} AS text FROM raw_posts)
WHERE text != ''
WINDOW same_text AS (PARTITION BY lower(text))
QUALIFY msg_id = min(msg_id) OVER same_text
"""
