"""Build a deduplicated Spanish corpus from labelled datasets and comment search results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from atalaya.filesystem import checkpoint, materialize
from atalaya.functions.expressions import quote_sql_strings
from atalaya.functions.text import (
    count_language_markers,
    truncate_text,
    collapse_whitespace,
    text_hash,
)
from atalaya.operators.groups import MAX_ROWS_PER_GROUP, first_per_key, top_per_group
from atalaya.operators.joins import lookup_join
from atalaya.operators.layout import with_pushdown_barrier
from atalaya.operators.ordering import with_position

TEXT_COLUMNS = ("text", "headline", "summary", "test_case")
LABEL_COLUMNS = ("label", "label_name", "label_gold")
MIN_DATASET_LENGTH = 12
MIN_COMMENT_LENGTH = 15
COMMENT_ORIGIN = "reddit/pullpush"
# Dataset rows with a Reddit source are assigned to these subreddits round-robin.
SUBREDDITS = ("peru", "PeruPolitica", "LatinAmerica")

CORPUS_FIELDS = ("id", "text", "source", "author", "origin", "label", "subreddit")
CORPUS_RECORD = ", ".join(f"{field} string" for field in CORPUS_FIELDS)

_SPLIT = ["dataset", "split_name"]
_HAS_TEXT_COLUMN = f"text_column IN ({', '.join(quote_sql_strings(TEXT_COLUMNS))})"


def _build_column_selector_sql(selector: str, columns: Sequence[str]) -> str:
    branches = " ".join(f"WHEN '{column}' THEN `{column}`" for column in columns)
    return f"CASE {selector} {branches} END"


def with_row_index(dataset_rows: DataFrame) -> DataFrame:
    """Add ``row_index``, each row's zero-based position in its dataset and split."""
    return with_position(dataset_rows, _SPLIT, "row_id", "row_index")


def unify(specs: DataFrame, dataset_rows: DataFrame) -> DataFrame:
    """Join each spec to the rows of its split and map its text and label columns to a common schema."""
    return lookup_join(dataset_rows, specs.filter(_HAS_TEXT_COLUMN), _SPLIT).selectExpr(
        "spec_id",
        *(
            column
            for column in ("row_id", "row_index")
            if column in dataset_rows.columns
        ),
        f"{_build_column_selector_sql('text_column', TEXT_COLUMNS)} AS text",
        "source",
        "dataset AS origin",
        f"coalesce({_build_column_selector_sql('label_column', LABEL_COLUMNS)}, '') AS label",
    )


def skipped_specs(specs: DataFrame, dataset_rows: DataFrame) -> DataFrame:
    """Return the specs with a missing dataset split or an unknown text column, along with the ``reason``."""
    splits = dataset_rows.selectExpr(*_SPLIT, "true AS has_rows").distinct()
    reason = f"CASE WHEN has_rows IS NULL THEN 'no such dataset' WHEN NOT {_HAS_TEXT_COLUMN} THEN 'no such column' END"
    specs_with_reason = specs.join(splits, _SPLIT, "left").selectExpr(
        *specs.columns, f"{reason} AS reason"
    )
    return specs_with_reason.filter("reason IS NOT NULL")


def _filter_spanish_and_hash(rows: DataFrame) -> DataFrame:
    return rows.filter(count_language_markers("text")["is_spanish"]).withColumn(
        "hash", text_hash("text")
    )


def dataset_candidates(unified: DataFrame) -> DataFrame:
    """Normalize and truncate texts, drop short or non-Spanish ones, and add ``hash`` and ``id``."""
    normalized = with_pushdown_barrier(
        unified, "text", collapse_whitespace("text")
    ).filter(f"length(text) >= {MIN_DATASET_LENGTH}")
    return _filter_spanish_and_hash(
        with_pushdown_barrier(normalized, "text", truncate_text("text"))
    ).selectExpr(
        "*", "concat(substring_index(origin, '/', -1), '_', left(hash, 12)) AS id"
    )


def build_dataset_records(candidates: DataFrame) -> DataFrame:
    """Add a deterministic ``author`` pseudonym and, for Reddit rows, a ``subreddit``. Requires ``row_index``."""
    subreddit = f"array({', '.join(quote_sql_strings(SUBREDDITS))})[int(row_index % {len(SUBREDDITS)})]"
    return candidates.selectExpr(
        "*",
        "concat('user_', string(1000 + bigint(conv(left(hash, 6), 16, 10)) % 900000)) AS author",
        f"IF(source = 'reddit', {subreddit}, NULL) AS subreddit",
    )


def corpus_to_dataset_records(records: DataFrame) -> DataFrame:
    """Convert corpus records to the dataset input of :func:`deduplicate_by_text_hash`.

    Their texts are already unique, so they can all share the same sort key.
    """
    return records.withColumns(
        {"hash": text_hash("text"), "spec_id": lit(0), "row_id": lit(0)}
    )


def build_comment_records(comments: DataFrame) -> DataFrame:
    """Convert Spanish comments that meet the minimum length to corpus records with ``fetch_id`` and ``hash``."""
    normalized = with_pushdown_barrier(
        comments, "text", collapse_whitespace("body")
    ).filter(f"length(text) >= {MIN_COMMENT_LENGTH}")
    return _filter_spanish_and_hash(normalized).selectExpr(
        "fetch_id",
        "hash",
        "concat('reddit_', coalesce(comment_id, left(hash, 10))) AS id",
        "text",
        "'reddit' AS source",
        "coalesce(author, 'unknown') AS author",
        f"'{COMMENT_ORIGIN}' AS origin",
        "'' AS label",
        "queried_subreddit AS subreddit",
    )


def deduplicate_by_text_hash(
    dataset_records: DataFrame, comment_records: DataFrame
) -> DataFrame:
    """Keep one row per ``hash``, preferring dataset records (in spec order) over comments."""
    rows = dataset_records.unionByName(comment_records, allowMissingColumns=True)
    return first_per_key(
        rows, ["hash"], rows["fetch_id"].asc_nulls_first(), "spec_id", "row_id"
    )


def cap_per_spec(candidates: DataFrame, cap: int, spec_count: int) -> DataFrame:
    """Keep each spec's first ``cap`` texts that no earlier spec selected; 0 means no cap.

    Rows are selected for all specs in parallel. Each spec then drops the texts that an earlier spec
    selected and selects again, until no duplicates remain. Each iteration finalizes at least one
    more spec, and the loop usually converges in two iterations.
    """
    if cap < 0:
        raise ValueError("cap must not be negative")
    if cap == 0:
        return first_per_key(candidates, ["hash"], "spec_id", "row_id")
    deduplicated = first_per_key(candidates, ["spec_id", "hash"], "row_id")
    # The other specs keep at most cap texts each, so no spec needs more than cap * spec_count candidates.
    available = materialize(_take_first_rows_per_spec(deduplicated, cap * spec_count))
    while True:
        selected = checkpoint(_take_first_rows_per_spec(available, cap))
        hash_stats = selected.groupBy("hash").agg(
            F.min("spec_id").alias("claimant"), F.count("*").alias("claims")
        )
        if hash_stats.filter("claims > 1").isEmpty():
            return selected
        eligible = available.join(hash_stats, "hash", "left").filter(
            "claimant IS NULL OR claimant >= spec_id"
        )
        available = checkpoint(eligible.select(*candidates.columns))


def _take_first_rows_per_spec(candidates: DataFrame, count: int) -> DataFrame:
    if count <= MAX_ROWS_PER_GROUP:
        return top_per_group(candidates, ["spec_id"], ["row_id"], count, "_place").drop(
            "_place"
        )
    return (
        with_position(candidates, ["spec_id"], "row_id", "_place")
        .filter(f"_place < {count}")
        .drop("_place")
    )
