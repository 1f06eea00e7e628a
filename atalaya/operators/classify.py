"""Classification of posts by their ``text`` column. Null text is treated as empty."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, size, split

from atalaya.functions import verdicts
from atalaya.functions.text import clean_text, fold_accents, preview
from atalaya.functions.verdicts import DEFAULT_RULES, ClassifierRules
from atalaya.operators.layout import with_pushdown_barrier
from atalaya.operators.matching import (
    CLEANED_WORDS,
    EXACT_WORDS,
    FOLDED_WORDS,
    SUBSTRINGS,
    Lexicon,
    with_term_hits,
)

VERDICT_KINDS = ("hate", "category", "side")
PREVIEW_LENGTH = 100

# selectExpr expressions that flatten the verdict columns of a classified post.
FLAT_VERDICT_COLUMNS = (
    "text_preview",
    "is_hate_speech",
    "hate_words",
    "is_terruco",
    "terruco_matches",
    "sentiment.score AS sentiment_score",
    "sentiment.label AS sentiment_label",
    "political_classification.label AS political_label",
    "political_classification.polarization_index",
    "discrimination_types",
    "toxicity_score",
    "needs_review",
)


def with_cleaned_text(posts: DataFrame) -> DataFrame:
    """Add the ``cleaned`` text, its ``words``, and its ``folded`` form without accents."""
    return with_pushdown_barrier(posts, "cleaned", clean_text("text")).withColumns(
        {"words": split("cleaned", " "), "folded": fold_accents("cleaned")}
    )


def with_verdict_hits(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the :func:`with_cleaned_text` columns and ``hits``, the lexicon matches for ``VERDICT_KINDS``."""
    return with_term_hits(
        with_cleaned_text(posts),
        "folded",
        lexicon,
        VERDICT_KINDS,
        CLEANED_WORDS,
        "hits",
    )


def classify(
    posts: DataFrame, lexicon: Lexicon, rules: ClassifierRules = DEFAULT_RULES
) -> DataFrame:
    """Add or replace ``text_preview`` and the ``schemas.VERDICTS`` columns, all non-null.

    Text cleaning and lexicon matching run once for all verdicts. Verdict columns that the caller
    doesn't select are pruned and never computed.
    """
    return (
        with_verdict_hits(posts, lexicon)
        .withColumns(
            {
                "text_preview": preview("text", PREVIEW_LENGTH),
                "hate_words": verdicts.matched_terms("hits", "hate"),
                "terruco_matches": verdicts.terruco_matches("words", rules),
                "sentiment": verdicts.sentiment("words", rules),
                "political_classification": verdicts.political_classification("hits"),
                "discrimination_types": verdicts.matched_labels("hits", "category"),
            }
        )
        .withColumns(
            {
                "is_hate_speech": size("hate_words") > 0,
                "is_terruco": size("terruco_matches") > 0,
            }
        )
        .withColumn("toxicity_score", verdicts.toxicity_score(rules))
        .withColumn("needs_review", col("toxicity_score") > rules.review_above)
        .drop("cleaned", "words", "folded", "hits")
    )


def with_topics(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``topics``: every political topic matched in the text, including in URLs and mentions."""
    folded = posts.withColumn("folded", fold_accents(lower("text")))
    hits = with_term_hits(folded, "folded", lexicon, ["topic"], FOLDED_WORDS, "hits")
    return hits.withColumn("topics", verdicts.topics("hits")).drop("folded", "hits")


def _with_substring_hits(posts: DataFrame, lexicon: Lexicon, kind: str) -> DataFrame:
    return with_term_hits(
        posts.withColumn("lowered", lower("text")),
        "lowered",
        lexicon,
        [kind],
        SUBSTRINGS,
        "hits",
    )


def with_targets(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``targets``: the watchlist terms that are substrings of the lowercased text."""
    return _with_substring_hits(posts, lexicon, "target").select(
        *posts.columns, expr("hits.term AS targets")
    )


def with_parties(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``parties``: the distinct parties with a substring match in the lowercased text."""
    hits = _with_substring_hits(posts, lexicon, "party")
    return hits.select(*posts.columns, expr("array_distinct(hits.label) AS parties"))


def find_party_mentions(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per post and ``party``, with its ``matched_terms`` and whether any is a ``whole_word`` match."""
    hits = _with_substring_hits(posts, lexicon, "party")
    mentions = hits.selectExpr("*", "explode(array_distinct(hits.label)) AS party")
    return with_term_hits(
        mentions, "lowered", lexicon, ["party"], EXACT_WORDS, "word_hits"
    ).select(
        *posts.columns,
        "party",
        expr(
            "array_distinct(filter(hits, hit -> hit.label = party).term) AS matched_terms"
        ),
        expr("array_contains(word_hits.label, party) AS whole_word"),
    )
