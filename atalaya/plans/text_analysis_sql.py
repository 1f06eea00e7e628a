"""DuckDB SQL equivalents of the queries in :mod:`text_analysis`."""

from atalaya import wordlists
from atalaya.plans.common_sql import WHITESPACE_CHARS, WORD_CHARS, rounded_ratio

_FOLDED_TERM = "strip_accents(lower(term))"


def with_cleaned_text(posts: str) -> str:
    text = "lower(coalesce(text, ''))"
    for pattern, replacement in (
        (f"(http|www)[^{WHITESPACE_CHARS}]+", ""),
        (f"@[{WORD_CHARS}]+", ""),
        (f"#([{WORD_CHARS}])", r"\1"),
        (f"[^{WORD_CHARS}{WHITESPACE_CHARS}]", " "),
        (f"[{WHITESPACE_CHARS}]+", " "),
    ):
        text = f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"
    return f"(SELECT *, trim({text}, ' ') AS cleaned, strip_accents(cleaned) AS folded FROM {posts})"


def _match_lexicon(
    kind: str,
    group_col: str,
    predicate: str,
    label: str = "label",
    form: str = _FOLDED_TERM,
) -> str:
    """Build SQL listing ``group_col`` values of ``kind`` entries with a term matching ``predicate``, in entry order."""
    groups = f"""
        SELECT coalesce(list(struct_pack(name, terms) ORDER BY first), []) FROM (
            SELECT {group_col} AS name, list({form}) AS terms, min(entry_id) AS first
            FROM lexicon WHERE kind = '{kind}' AND label = {label} GROUP BY {group_col})"""
    return f"[entry.name FOR entry IN ({groups}) IF len([term FOR term IN entry.terms IF {predicate}]) > 0]"


_IS_WHOLE_WORD_MATCH = " OR ".join(
    f"contains(' ' || folded || ' ', ' ' || term || '{suffix} ')"
    for suffix in ("", "s", "es")
)


def with_verdicts(posts: str) -> str:
    """Build a subquery that classifies ``text`` and adds the results to ``posts`` as flat columns."""
    terruco = " || ".join(
        f"[word FOR word IN words IF word IN {list(group)}]"
        for group in wordlists.TERRUCO_GROUPS
    )
    polarity = f"(word IN {list(wordlists.POSITIVE_WORDS)})::int - (word IN {list(wordlists.NEGATIVE_WORDS)})::int"
    negation_sign = f"CASE WHEN place > 1 AND words[place - 1] IN {list(wordlists.NEGATIONS)} THEN -1 ELSE 1 END"
    toxicity = """4000 * is_hate_speech::int + 3000 * is_terruco::int + 500 * len(discrimination_types)
                  + round(1000 * greatest(0, -sentiment_score))::int"""
    return f"""(
        WITH split AS (SELECT *, string_split(cleaned, ' ') AS words FROM {with_cleaned_text(posts)}),
        found AS MATERIALIZED (
            SELECT *, left(coalesce(text, ''), 100) AS text_preview,
                {_match_lexicon("hate", "term", _IS_WHOLE_WORD_MATCH)} AS hate_words,
                {_match_lexicon("category", "label", _IS_WHOLE_WORD_MATCH)} AS discrimination_types,
                len({_match_lexicon("side", "term", _IS_WHOLE_WORD_MATCH, "'izquierda'")}) AS left_score,
                len({_match_lexicon("side", "term", _IS_WHOLE_WORD_MATCH, "'derecha'")}) AS right_score,
                {terruco} AS terruco_matches,
                list_sum(list_transform(words, lambda word, place: ({polarity}) * {negation_sign})) AS balance
            FROM split),
        scored AS (
            SELECT *, len(hate_words) > 0 AS is_hate_speech, len(terruco_matches) > 0 AS is_terruco,
                greatest(-1, least(1, {rounded_ratio("2 * balance", "len(words)", 3)})) AS sentiment_score,
                CASE WHEN 20 * balance > len(words) THEN 'positivo' WHEN 20 * balance < -len(words) THEN 'negativo'
                     ELSE 'neutro' END AS sentiment_label,
                CASE WHEN left_score + right_score = 0 THEN 'neutro' WHEN right_score > left_score THEN 'derecha'
                     ELSE 'izquierda' END AS political_label,
                coalesce({rounded_ratio("abs(left_score - right_score)", "left_score + right_score", 3)}, 0)
                    AS polarization_index
            FROM found)
        SELECT *, {rounded_ratio(toxicity, "10000", 3)} AS toxicity_score, toxicity_score > 0.5 AS needs_review
        FROM scored)"""


def _mark_word_boundaries(text: str) -> str:
    """Add boundary markers at both ends of ``text`` and around separators so substring search matches whole words."""
    return rf"(chr(1) || regexp_replace({text}, '([^{WORD_CHARS}])', chr(2) || '\1' || chr(1), 'g') || chr(2))"


def with_topics(posts: str) -> str:
    matched_topics = _match_lexicon(
        "topic",
        "label",
        "contains(marked, term)",
        form=_mark_word_boundaries(_FOLDED_TERM),
    )
    marked_text = _mark_word_boundaries("strip_accents(lower(coalesce(text, '')))")
    return f"""(
        SELECT *, CASE WHEN len(found) > 0 THEN found ELSE ['otros'] END AS topics
        FROM (SELECT *, {matched_topics} AS found FROM (SELECT *, {marked_text} AS marked FROM {posts})))"""


VERDICT_COLUMNS = """
    text_preview, is_hate_speech, hate_words, is_terruco, terruco_matches, sentiment_score, sentiment_label,
    political_label, polarization_index, discrimination_types, toxicity_score, needs_review"""

_CLASSIFIED = with_verdicts("raw_posts")

CLEAN_TEXT_SQL = f"SELECT msg_id, cleaned, folded FROM {with_cleaned_text('raw_posts')}"
DETECT_HATE_TERMS_SQL = f"SELECT msg_id, is_hate_speech, hate_words FROM {_CLASSIFIED}"
DETECT_TERRUCO_SQL = f"SELECT msg_id, is_terruco, terruco_matches FROM {_CLASSIFIED}"
SCORE_SENTIMENT_SQL = (
    f"SELECT msg_id, sentiment_score, sentiment_label FROM {_CLASSIFIED}"
)
SCORE_POLARIZATION_SQL = f"""
SELECT msg_id, political_label, left_score, right_score, polarization_index FROM {_CLASSIFIED}
"""
DISCRIMINATION_CATEGORIES_SQL = (
    f"SELECT msg_id, discrimination_types FROM {_CLASSIFIED}"
)
CLASSIFY_POSTS_SQL = f"SELECT msg_id, post_id, {VERDICT_COLUMNS} FROM {_CLASSIFIED}"
CLASSIFY_TOPICS_SQL = f"SELECT msg_id, topics FROM {with_topics('raw_posts')}"

PARTY_MENTIONS_SQL = f"""
SELECT msg_id, label AS party, list(term ORDER BY first) AS matched_terms,
       bool_or(contains({_mark_word_boundaries("lower(text)")}, {_mark_word_boundaries("term")})) AS whole_word
FROM raw_posts
JOIN (SELECT label, term, min(entry_id) AS first FROM lexicon WHERE kind = 'party' GROUP BY ALL)
    ON contains(lower(text), term)
GROUP BY ALL
"""
