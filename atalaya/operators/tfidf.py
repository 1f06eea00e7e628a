"""Tokenization, keyword extraction and TF-IDF weighting, either exact per word or with feature hashing."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, sort_array, unwrap_udt

from atalaya.functions.expressions import quote_sql_strings
from atalaya.operators.groups import top_per_group
from atalaya.operators.joins import Join, broadcast_join
from atalaya.operators.layout import with_pushdown_barrier
from atalaya.wordlists import STOP_WORDS

NUM_FEATURES = 2000
MIN_DOC_FREQ = 2
MIN_KEYWORD_LENGTH = 4


def words(text_col: str, min_length: int = 1) -> Column:
    """Lowercase the text, split on ASCII whitespace and remove stop words. Punctuation is preserved."""
    return expr(
        rf"""
        filter(split(lower(`{text_col}`), r'\s+'),
               word -> length(word) >= {min_length} AND word NOT IN ({", ".join(quote_sql_strings(STOP_WORDS))}))"""
    )


def extract_keywords(text_col: str) -> Column:
    """Return the :func:`words` with at least ``MIN_KEYWORD_LENGTH`` characters."""
    return words(text_col, MIN_KEYWORD_LENGTH)


def idf(num_docs: int, min_doc_freq: int = MIN_DOC_FREQ) -> Column:
    """Compute the smoothed IDF from ``doc_freq``. Terms below ``min_doc_freq`` are unreliable and get 0."""
    return expr(
        f"IF(doc_freq >= {min_doc_freq}, ln({num_docs + 1} / (doc_freq + 1)), 0D) AS idf"
    )


def count_words(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per text and ``word`` with its count in ``uses``, by run-length encoding the sorted words."""
    run_starts = "array_compact(transform(words, (word, at) -> IF(word <=> get(words, at - 1), NULL, at)))"
    run_struct = "struct(words[start] AS word, coalesce(get(starts, number + 1), size(words)) - start AS uses)"
    return (
        with_pushdown_barrier(texts, "words", sort_array(words("text")))
        .withColumn("starts", expr(run_starts))
        .selectExpr(
            *passthrough_cols,
            f"inline(transform(starts, (start, number) -> {run_struct}))",
        )
    )


def word_weights(texts: DataFrame, num_docs: int) -> DataFrame:
    """Compute ``term_freq``, ``doc_freq`` and ``idf`` per word. ``num_docs`` is the row count of ``texts``."""
    by_word = count_words(texts).groupBy("word")
    return by_word.agg(
        F.sum("uses").alias("term_freq"), count("*").alias("doc_freq")
    ).select("*", idf(num_docs))


def characteristic_words(
    texts: DataFrame, key: str, weights: DataFrame, join: Join, top_n: int
) -> DataFrame:
    """Return the ``top_n`` words of each text by TF-IDF, considering only words present in ``weights``."""
    weighted = join(count_words(texts, key), weights, ["word"]).selectExpr(
        key, "word", "uses * idf AS weight"
    )
    ranked = top_per_group(
        weighted, [key], [desc("weight"), "word"], top_n, "word_rank"
    )
    return ranked.select(key, "word_rank", "word", "weight")


def with_hashed_counts(texts: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add each text's ``words`` and ``counts``, a sparse vector of hashed term frequencies."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features
    )
    return hashing_tf.transform(texts.withColumn("words", words("text")))


def count_hashed_features(
    texts: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Return one row per text and nonzero hashed ``feature``, with its ``term_freq``."""
    vectors = with_hashed_counts(texts, num_features).withColumn(
        "counts", unwrap_udt("counts")
    )
    entries = "zip_with(counts.indices, counts.values, (feature, uses) -> struct(feature, bigint(uses) AS term_freq))"
    return vectors.selectExpr(*texts.columns, f"inline({entries})")


def fit_idf(counts: DataFrame, num_docs: int) -> DataFrame:
    """Fit ``doc_freq`` and ``idf`` per feature on the :func:`count_hashed_features` output for ``num_docs`` texts."""
    return (
        counts.groupBy("feature")
        .agg(count("*").alias("doc_freq"))
        .select("*", idf(num_docs))
    )


def with_tfidf_weight(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the TF-IDF ``weight``. Hashing limits ``weights`` to one row per feature, so it is safe to broadcast."""
    return broadcast_join(counts, weights, ["feature"]).selectExpr(
        *counts.columns, "term_freq * idf AS weight"
    )
