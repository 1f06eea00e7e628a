"""Jobs that build, extend and summarize the text corpus that is replayed to test the detector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from atalaya.concurrency import run_concurrently
from atalaya.filesystem import Location, resolve_output_dir
from atalaya.operators import corpus
from atalaya.operators.groups import first_per_key
from atalaya.operators.layout import repartition_if_small
from atalaya.schemas import TABLES
from atalaya.sources.corpus_files import parse_annotated_records
from atalaya.sources.stores import BatchLog, StoredTable, new_batch_name
from atalaya.sources.tables import empty_table, read_numbered_lines, read_table

TRIAL_MAX_TEXTS_PER_SPEC = 100

SKIPPED_SPEC = f"{TABLES['dataset_specs']}, reason string"
ORIGIN_COUNTS_SCHEMA = "origin string, kept bigint"
ANNOTATED_RECORD = """
    line_id bigint, id string, text string, source string, is_hate_speech boolean, is_aggressive boolean,
    author string"""
EXPORTED_COMMENT = "fetch_id bigint, id string, text string, source string, author string, subreddit string, score int"


def _load_unified_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = corpus.with_row_index(read_table(spark, data_dir, "dataset_rows"))
    return corpus.unify(read_table(spark, data_dir, "dataset_specs"), rows)


def _load_comment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.build_comment_records(
        repartition_if_small(read_table(spark, data_dir, "reddit_comments"), "fetch_id")
    )


def _report_skipped_specs(data_dir: str, out_path: Location) -> None:
    specs, rows = (
        read_table(out_path.spark, data_dir, name)
        for name in ("dataset_specs", "dataset_rows")
    )
    StoredTable(out_path / "skipped_specs", SKIPPED_SPEC, file_format="json").replace(
        corpus.skipped_specs(specs, rows)
    )


def unify_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map all datasets to a common schema using their specs. Unreadable specs are written to ``skipped_specs``."""
    out_path = resolve_output_dir(spark, out_dir)
    unified, _ = run_concurrently(
        spark,
        lambda: _load_unified_datasets(spark, data_dir),
        lambda: _report_skipped_specs(data_dir, out_path),
    )
    return unified


def reddit_corpus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Spanish Reddit comments as corpus records, deduplicated by text, keeping the earliest fetch."""
    records = first_per_key(
        _load_comment_records(spark, data_dir), ["hash"], "fetch_id"
    )
    return records.select(*corpus.CORPUS_FIELDS).withColumnRenamed("id", "corpus_id")


def corpus_table(out_path: Location) -> StoredTable:
    """Return the corpus table that :func:`build_corpus` writes under ``out_path``."""
    return StoredTable(out_path / "corpus", corpus.CORPUS_RECORD, file_format="json")


def build_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cap: int = 0,
    with_comments: bool = True,
    base: DataFrame | None = None,
) -> DataFrame:
    """Merge datasets and comments into one Spanish corpus, deduplicated by text.

    Overwrites the JSON-lines table ``corpus`` and the ``skipped_specs`` and ``kept_per_origin`` reports.
    Each dataset spec contributes at most ``cap`` texts; 0 means no cap.

    ``base`` is the result of the preceding build without comments, for the same tables, output directory and cap.
    If given, its records and ``skipped_specs`` report are reused and the datasets aren't read again.
    """
    out_path = resolve_output_dir(spark, out_dir)
    table = corpus_table(out_path)

    def load_dataset_records() -> DataFrame:
        if base is not None:
            return corpus.corpus_to_dataset_records(
                base.withColumnRenamed("corpus_id", "id")
            )
        candidates = corpus.dataset_candidates(_load_unified_datasets(spark, data_dir))
        if cap:
            candidates = corpus.cap_per_spec(
                candidates, cap, read_table(spark, data_dir, "dataset_specs").count()
            )
        return corpus.build_dataset_records(candidates)

    def write_corpus() -> None:
        empty_comments = empty_table(spark, TABLES["reddit_comments"])
        comments = (
            _load_comment_records(spark, data_dir)
            if with_comments
            else corpus.build_comment_records(empty_comments)
        )
        records = corpus.deduplicate_by_text_hash(load_dataset_records(), comments)
        table.replace(records.select(*corpus.CORPUS_FIELDS))
        origin_counts = table.read().groupBy("origin").agg(count("*").alias("kept"))
        StoredTable(
            out_path / "kept_per_origin", ORIGIN_COUNTS_SCHEMA, file_format="json"
        ).replace(origin_counts)

    if base is None:
        run_concurrently(
            spark, write_corpus, lambda: _report_skipped_specs(data_dir, out_path)
        )
    else:
        write_corpus()
    return table.read().withColumnRenamed("id", "corpus_id")


def capped_corpus(
    spark: SparkSession, data_dir: str, cap: int = TRIAL_MAX_TEXTS_PER_SPEC
) -> DataFrame:
    """Build a trial corpus from the datasets only, with at most ``cap`` texts per spec; 0 means no cap."""
    candidates = corpus.dataset_candidates(_load_unified_datasets(spark, data_dir))
    capped = corpus.cap_per_spec(
        candidates, cap, read_table(spark, data_dir, "dataset_specs").count()
    )
    return capped.selectExpr(
        "spec_id", "row_index", "id AS corpus_id", "text", "origin"
    )


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input (``offered``) and retained (``kept``) texts per origin, with a 'TOTAL' row."""
    rows = repartition_if_small(read_table(spark, data_dir, "dataset_rows"), "row_id")
    unified = corpus.unify(read_table(spark, data_dir, "dataset_specs"), rows)
    deduplicated = corpus.deduplicate_by_text_hash(
        corpus.dataset_candidates(unified), _load_comment_records(spark, data_dir)
    )
    comment_counts = read_table(spark, data_dir, "reddit_comments").selectExpr(
        f"'{corpus.COMMENT_ORIGIN}' AS origin",
        "count(DISTINCT fetch_id) AS offered",
        "0L AS kept",
    )
    return (
        unified.selectExpr("origin", "1L AS offered", "0L AS kept")
        .unionByName(deduplicated.selectExpr("origin", "0L AS offered", "1L AS kept"))
        .unionByName(comment_counts)
        .rollup("origin")
        .agg(F.sum("offered").alias("offered"), F.sum("kept").alias("kept"))
        .fillna("TOTAL", "origin")
    )


def import_annotated_tsv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Append hand-labelled tweets to the JSON-lines directory ``annotated_corpus`` and return the new records.

    Reads TSV files from the ``files`` path if given, otherwise the ``annotated_lines`` table.
    """
    lines = repartition_if_small(
        read_numbered_lines(spark, data_dir, "annotated_lines", files), "line_id"
    )
    batch_log = BatchLog(
        resolve_output_dir(spark, out_dir) / "annotated_corpus",
        ANNOTATED_RECORD,
        "json",
    )
    batch_name = new_batch_name("import")
    batch_log.append(parse_annotated_records(lines), batch_name)
    return batch_log.read([batch_name]).withColumnRenamed("id", "corpus_id")


def export_reddit_bulk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the JSON-lines table ``reddit_export`` with all fetched comments that aren't empty or deleted."""
    comments = read_table(spark, data_dir, "reddit_comments")
    records = comments.filter(
        "comment_id IS NOT NULL AND body NOT IN ('', '[deleted]')"
    ).selectExpr(
        "fetch_id",
        "comment_id AS id",
        "body AS text",
        "'reddit' AS source",
        "coalesce(author, '') AS author",
        "queried_subreddit AS subreddit",
        "coalesce(score, 0) AS score",
    )
    table = StoredTable(
        resolve_output_dir(spark, out_dir) / "reddit_export",
        EXPORTED_COMMENT,
        file_format="json",
    )
    # Duplicate results are identical in every column, so distinct() is enough.
    table.replace(records.distinct())
    return table.read().withColumnRenamed("id", "corpus_id")
