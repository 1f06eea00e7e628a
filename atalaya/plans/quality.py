"""Lexicon evaluation: classification metrics against gold labels and per-term match counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from atalaya.functions.text import fill_unknown
from atalaya.operators.classify import VERDICT_KINDS, classify, with_verdict_hits
from atalaya.operators.layout import repartition_if_small
from atalaya.sources.tables import load_lexicon, read_table

# Gold label values used by the labelled datasets.
POSITIVE_LABELS = ("hateful", "1")
NEGATIVE_LABELS = ("non-hateful", "0")


def detector_gold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the hate, toxic and review rules for each origin dataset.

    Labelled texts are replayed many times, so they are deduplicated before classification.
    """
    label = col("metadata.gold_label")
    labelled = read_table(spark, data_dir, "raw_posts").filter(
        label.isin(*POSITIVE_LABELS, *NEGATIVE_LABELS) & col("text").isNotNull()
    )
    examples = labelled.select(
        fill_unknown("origin").alias("origin"),
        "text",
        label.isin(*POSITIVE_LABELS).alias("truth"),
    )
    predictions = classify(
        examples.distinct(), load_lexicon(spark, data_dir)
    ).selectExpr(
        "origin",
        "truth",
        """stack(3, 'hate', is_hate_speech,
                    'toxic', is_hate_speech OR is_terruco,
                    'review', needs_review) AS (rule_name, predicted)""",
    )
    confusion_matrix = predictions.groupBy("origin", "rule_name").agg(
        expr("count_if(predicted AND truth) AS tp"),
        expr("count_if(predicted AND NOT truth) AS fp"),
        expr("count_if(NOT predicted AND truth) AS fn"),
        expr("count_if(NOT predicted AND NOT truth) AS tn"),
    )
    return confusion_matrix.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision_rate",
        "try_divide(tp, tp + fn) AS recall_rate",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def lexicon_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lexicon term, count matching posts, distinct authors and posts where it is its kind's only match."""
    lexicon = load_lexicon(spark, data_dir)
    posts = repartition_if_small(
        read_table(spark, data_dir, "raw_posts").select("msg_id", "author", "text"),
        "msg_id",
    )
    is_sole_hit = "size(filter(hits, other -> other.kind = hit.kind)) = 1"
    flagged_hits = (
        f"transform(hits, hit -> struct(hit.entry_id, {is_sole_hit} AS sole))"
    )
    counts = (
        with_verdict_hits(posts, lexicon)
        .selectExpr("nullif(author, '') AS author", f"inline({flagged_hits})")
        .groupBy("entry_id")
        .agg(
            count("*").alias("posts"),
            count_distinct("author").alias("authors"),
            count_if("sole").alias("sole_hits"),
        )
    )
    entries = lexicon.table.filter(col("kind").isin(*VERDICT_KINDS)).drop("folded")
    return entries.join(counts, "entry_id", "left").fillna(
        0, ["posts", "authors", "sole_hits"]
    )
