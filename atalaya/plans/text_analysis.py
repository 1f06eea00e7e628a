"""Run the classifier and its individual detectors on the ``raw_posts`` table."""

from pyspark.sql import DataFrame, SparkSession

from atalaya.functions import verdicts
from atalaya.functions.verdicts import DEFAULT_RULES, ClassifierRules
from atalaya.operators.classify import (
    FLAT_VERDICT_COLUMNS,
    classify,
    find_party_mentions,
    with_cleaned_text,
    with_topics,
)
from atalaya.operators.layout import repartition_if_small
from atalaya.operators.matching import Lexicon
from atalaya.sources.tables import load_lexicon, read_table


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "raw_posts").select("msg_id", "post_id", "text"),
        "msg_id",
    )


def _load_and_classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(_load_posts(spark, data_dir), load_lexicon(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and accent-folded forms of each post's text used for matching."""
    return with_cleaned_text(_load_posts(spark, data_dir)).select(
        "msg_id", "cleaned", "folded"
    )


def detect_hate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lexicon hate terms and their plurals in each post as whole words, ignoring case and accents."""
    return _load_and_classify_posts(spark, data_dir).select(
        "msg_id", "is_hate_speech", "hate_words"
    )


def detect_terruco(
    spark: SparkSession, data_dir: str, rules: ClassifierRules = DEFAULT_RULES
) -> DataFrame:
    """Find the words in each post that label an opponent a terrorist or subversive."""
    return (
        with_cleaned_text(_load_posts(spark, data_dir))
        .select(
            "msg_id", verdicts.terruco_matches("words", rules).alias("terruco_matches")
        )
        .selectExpr(
            "msg_id", "size(terruco_matches) > 0 AS is_terruco", "terruco_matches"
        )
    )


def score_sentiment(
    spark: SparkSession, data_dir: str, rules: ClassifierRules = DEFAULT_RULES
) -> DataFrame:
    """Score each post's sentiment from positive and negative words; a negation flips the next word's polarity."""
    return (
        with_cleaned_text(_load_posts(spark, data_dir))
        .select("msg_id", verdicts.sentiment("words", rules).alias("sentiment"))
        .selectExpr(
            "msg_id",
            "sentiment.score AS sentiment_score",
            "sentiment.label AS sentiment_label",
        )
    )


def score_polarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's political leaning and polarization index from its political terms."""
    return _load_and_classify_posts(spark, data_dir).selectExpr(
        "msg_id",
        "political_classification.label AS political_label",
        "political_classification.scores.izquierda AS left_score",
        "political_classification.scores.derecha AS right_score",
        "political_classification.polarization_index",
    )


def discrimination_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrimination categories matched in each post."""
    return _load_and_classify_posts(spark, data_dir).select(
        "msg_id", "discrimination_types"
    )


def classify_posts(
    spark: SparkSession,
    data_dir: str,
    lexicon: Lexicon | None = None,
    rules: ClassifierRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all classifier outputs for each post, including the toxicity score and moderator review flag."""
    classified = classify(
        _load_posts(spark, data_dir), lexicon or load_lexicon(spark, data_dir), rules
    )
    return classified.selectExpr("msg_id", "post_id", *FLAT_VERDICT_COLUMNS)


def classify_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each post with all matching political topics, or 'otros' if none match."""
    return with_topics(
        _load_posts(spark, data_dir), load_lexicon(spark, data_dir)
    ).select("msg_id", "topics")


def party_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parties mentioned in each post; ``whole_word`` is false for matches inside other words."""
    mentions = find_party_mentions(
        _load_posts(spark, data_dir), load_lexicon(spark, data_dir)
    )
    return mentions.select("msg_id", "party", "matched_terms", "whole_word")
