"""Offline end-to-end run of the pipeline, from the datasets to the batch reports, without any live platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, monotonically_increasing_id, struct

from atalaya.functions.verdicts import toxic_count_aggs
from atalaya.plans.batch import read_report, write_reports
from atalaya.plans.corpus import build_corpus, corpus_table
from atalaya.plans.messages import replay_records
from atalaya.plans.reports import HISTORICAL
from atalaya.sources.classified import History, decode_log
from atalaya.sources.tables import load_lexicon
from atalaya.sources.topics import CLASSIFIED, RAW_TOPICS
from atalaya.streaming.detector import HateDetector
from atalaya.streaming.job import Workspace


def datasets_to_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cap: int = 0
) -> DataFrame:
    """Build, replay and classify the corpus, write the reports, and reconcile all steps per origin and source.

    The corpus is built and replayed twice: first from the datasets alone, then with the Reddit comments.
    Each replay publishes new posts, so a dataset text is counted twice and a comment once. ``source_total``
    is the source's total as read back from the historical report.
    """
    workspace = Workspace(spark, out_dir)
    lexicon = load_lexicon(spark, data_dir)
    corpus = corpus_table(workspace.folder)
    reports_dir = workspace.folder / "reports"
    base_corpus = None
    for with_comments in (False, True):
        base_corpus = build_corpus(
            spark, data_dir, str(workspace.folder), cap, with_comments, base=base_corpus
        )
        record = struct("*", col("text").alias("content")).alias("record")
        # A retried file scan returns the same rows in the same order, so these ids are stable.
        replay_records(
            corpus.read().select(
                monotonically_increasing_id().alias("line_id"), record
            ),
            workspace.topics,
        )
    HateDetector(workspace, lexicon).catch_up(
        workspace.follow(*RAW_TOPICS, start="earliest")
    )
    history = History("log", decode_log(workspace.topics.read(CLASSIFIED)))
    key_cols = ["origin", "source"]
    posts = write_reports(
        history,
        lexicon,
        reports_dir,
        carried=[*key_cols, "is_hate_speech", "is_terruco", "toxicity_score"],
    )
    if posts is None:
        posts = history.posts()

    corpus_counts = (
        corpus.read().groupBy(*key_cols).agg(count("*").alias("corpus_texts"))
    )
    post_aggs = (
        count("*").alias("posts"),
        *toxic_count_aggs(),
        avg("toxicity_score").alias("avg_toxicity"),
    )
    report = read_report(
        reports_dir, HISTORICAL, "by_source array<struct<source string, total bigint>>"
    )
    source_totals = report.selectExpr("inline(by_source)").withColumnRenamed(
        "total", "source_total"
    )
    reconciled = corpus_counts.join(
        posts.groupBy(*key_cols).agg(*post_aggs), key_cols, "left"
    )
    return reconciled.join(source_totals, "source", "left").select(
        *reconciled.columns, "source_total"
    )
