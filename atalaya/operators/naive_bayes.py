"""A naive Bayes text classifier that stores its model as a DataFrame to support any vocabulary size.

The model has one row per word with its ``log_odds`` for the positive class, which also lets
moderators inspect the learned terms. The class prior is stored under the empty-string token.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log, when

from atalaya.filesystem import checkpoint
from atalaya.functions.numbers import exact_sum
from atalaya.functions.text import clean_text, fold_accents
from atalaya.operators.joins import lookup_join

MODEL_SCHEMA = "word string, log_odds double"


def _explode_distinct_words(
    texts: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode each text into one row per distinct word, always including the empty-string token."""
    folded = texts.select(
        *passthrough_cols, fold_accents(clean_text("text")).alias("folded")
    )
    return folded.selectExpr(
        *passthrough_cols, "explode(array_union(array(''), split(folded, ' '))) AS word"
    )


def fit(examples: DataFrame) -> DataFrame:
    """Train a model on rows of ``text`` and boolean ``label``, with add-one smoothing."""
    prior_placeholder = examples.sparkSession.sql(
        "SELECT boolean(NULL) AS label, '' AS word"
    )
    grouped = (
        _explode_distinct_words(examples, ["label"])
        .unionByName(prior_placeholder)
        .groupBy("word")
    )
    counts = checkpoint(
        grouped.agg(
            expr("count_if(label) + 1 AS yes"), expr("count_if(NOT label) + 1 AS no")
        )
    )
    token_count_ratio = (
        counts.filter("word != ''").selectExpr("sum(no) / sum(yes)").scalar()
    )
    scale = when(col("word") == "", 1.0).otherwise(token_count_ratio)
    return counts.select("word", log(col("yes") / col("no") * scale).alias("log_odds"))


def score(texts: DataFrame, model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Predict the positive-class ``probability`` of each text. ``keys`` must uniquely identify a text."""
    grouped = lookup_join(
        _explode_distinct_words(texts, keys), model, ["word"]
    ).groupBy(*keys)
    totals = grouped.agg(exact_sum("log_odds").cast("double").alias("log_odds"))
    return totals.selectExpr(*keys, "1 / (1 + exp(-log_odds)) AS probability")
