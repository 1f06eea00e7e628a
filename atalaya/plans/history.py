"""Jobs that load the classified history, rescore it, and queue flagged posts for moderator review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from atalaya.filesystem import checkpoint, materialize, resolve_output_dir
from atalaya.functions.times import parse_timestamp
from atalaya.functions.verdicts import DEFAULT_RULES, ClassifierRules
from atalaya.operators.classify import classify
from atalaya.operators.joins import lookup_join
from atalaya.operators.ordering import with_position, with_rank
from atalaya.schemas import CLASSIFIED_POST
from atalaya.sources.classified import History, load_log_history, read_archive
from atalaya.sources.stores import BatchLog, StoredTable
from atalaya.sources.tables import load_lexicon

RESCORED_POST = f"""
    {CLASSIFIED_POST},
    previous struct<is_hate_speech boolean, is_terruco boolean, needs_review boolean, toxicity_score double>"""
QUEUED_POST = """
    post_id string, queue_position bigint, author string, source string, text_preview string,
    hate_words array<string>, toxicity_score double, author_flagged bigint"""


def load_classified_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and flatten the at-least-once classified log, keeping the first record of each post."""
    posts = (
        load_log_history(spark, data_dir)
        .posts()
        .withColumn("processed_at", parse_timestamp("processed_at"))
    )
    return posts.selectExpr(
        "post_id",
        "record_id",
        "source",
        "origin",
        "author",
        "text",
        "is_hate_speech",
        "is_terruco",
        "sentiment.label AS sentiment_label",
        "political_classification.polarization_index",
        "discrimination_types",
        "toxicity_score",
        "processed_at",
    )


def load_archive_folder(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively read a directory's finalized JSON-lines files, returning one flattened row per valid line."""
    posts = read_archive(spark, archive_dir).withColumn(
        "processed_at", parse_timestamp("processed_at")
    )
    return posts.selectExpr(
        "post_id",
        "source",
        "origin",
        "author",
        "text",
        "is_hate_speech",
        "hate_words",
        "is_terruco",
        "sentiment.label AS sentiment_label",
        "political_classification.scores.izquierda AS left_score",
        "political_classification.scores.derecha AS right_score",
        "toxicity_score",
        "processed_at",
    )


def describe_history(history: History) -> DataFrame:
    """Return one row with the history's provenance and summary counts."""
    return history.posts().selectExpr(
        f"'{history.provenance}' AS provenance",
        "count(*) AS records",
        "count(DISTINCT post_id) AS distinct_posts",
        "count_if(is_hate_speech) AS hate_count",
    )


def reclassify_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: ClassifierRules = DEFAULT_RULES,
) -> DataFrame:
    """Rescore every post with the current lexicon and return those whose flags changed.

    All posts are written as the next ``history/version-N``, each with its ``previous`` verdicts.
    The log and earlier versions are not modified.
    """
    posts = load_log_history(spark, data_dir).posts()
    with_previous = posts.selectExpr(
        "*",
        "struct(is_hate_speech, is_terruco, needs_review, toxicity_score) AS previous",
    )
    versions = BatchLog(resolve_output_dir(spark, out_dir) / "history", RESCORED_POST)
    version = f"version-{len(versions.batch_names()) + 1:05d}"
    versions.append(
        classify(with_previous, load_lexicon(spark, data_dir), rules), version
    )
    comparison = versions.read([version]).selectExpr(
        "post_id",
        "previous.is_hate_speech IS TRUE AS old_hate",
        "is_hate_speech AS new_hate",
        "previous.is_terruco IS TRUE AS old_terruco",
        "is_terruco AS new_terruco",
        "previous.needs_review IS TRUE AS old_review",
        "needs_review AS new_review",
        "previous.toxicity_score AS old_toxicity",
        "toxicity_score AS new_toxicity",
    )
    return comparison.filter(
        "old_hate != new_hate OR old_terruco != new_terruco OR old_review != new_review"
    )


def review_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``review_queue`` with all flagged posts, most toxic first, and each author's flagged post count.

    A post's position is the rank of its score plus its offset among tied posts, which avoids
    sorting the whole queue in a single task.
    """
    passthrough_cols = (
        "author",
        "source",
        "text_preview",
        "hate_words",
        "toxicity_score",
    )
    flagged = load_log_history(spark, data_dir).posts().filter("needs_review")
    flagged = materialize(flagged.select("record_id", "post_id", *passthrough_cols))
    author_counts = checkpoint(
        flagged.filter("author != ''")
        .groupBy("author")
        .agg(count("*").alias("author_flagged"))
    )
    ranked = with_position(
        with_rank(flagged, "toxicity_score", "rank"),
        ["rank"],
        "record_id",
        "ties_before",
    )
    queue = lookup_join(ranked, author_counts, ["author"], "left")
    table = StoredTable(
        resolve_output_dir(spark, out_dir) / "review_queue", QUEUED_POST
    )
    table.replace(
        queue.selectExpr(
            "post_id",
            "rank + ties_before AS queue_position",
            *passthrough_cols,
            "author_flagged",
        )
    )
    return table.read()
