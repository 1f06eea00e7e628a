"""Parsers for corpus files in JSON Lines and TSV format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

from atalaya.functions.records import parse_json_object
from atalaya.functions.text import trim_whitespace
from atalaya.operators.layout import with_pushdown_barrier

CORPUS_LINE = """
    id string, text string, content string, source string, author string, origin string, label string,
    subreddit string"""

ANNOTATED_FIELDS = ("id", "text", "hate", "targeted", "aggressive")

# A field may start with a quoted section, which runs to the closing quote or, if unclosed, the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def parse_corpus_records(lines: DataFrame) -> DataFrame:
    """Add a parsed ``record`` column, dropping lines that aren't complete JSON objects."""
    decoded_df = with_pushdown_barrier(
        lines, "record", parse_json_object(trim_whitespace("line"), CORPUS_LINE)
    )
    return decoded_df.filter("record IS NOT NULL")


def select_corpus_lines(lines: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Return the lines of the first file in ``file_names`` with a valid record, falling back to the last file."""
    *preferred_dfs, fallback_df = (
        lines.filter(col("file_name") == name) for name in file_names
    )
    return next(
        (df for df in preferred_dfs if not parse_corpus_records(df).isEmpty()),
        fallback_df,
    )


def with_tsv_columns(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split each non-empty ``line`` into the named columns; missing fields are null, extra ones ignored.

    Spark's CSV reader would convert empty fields to null and interpret stray quotes and backslashes as
    quoting and escapes, corrupting free-form text.
    """
    fields = regexp_extract_all(
        concat(lit("\t"), "line"), lit(rf"\t((?:{_QUOTED_FIELD_PATTERN})?[^\t]*+)")
    )
    quoted_prefix = rf"\A{_QUOTED_FIELD_PATTERN}"
    unquoted = transform(
        fields,
        lambda field: concat(
            replace(regexp_extract(field, quoted_prefix, 1), lit('""'), lit('"')),
            regexp_replace(field, quoted_prefix, ""),
        ),
    )
    column_exprs = (
        f"get(_fields, {index}) AS `{name}`" for index, name in enumerate(column_names)
    )
    return (
        lines.filter("line != ''")
        .withColumn("_fields", unquoted)
        .selectExpr(*lines.columns, *column_exprs)
    )


def parse_annotated_records(lines: DataFrame) -> DataFrame:
    """Parse corpus records from the lines of a headerless TSV file of hand-labelled tweets."""
    return with_tsv_columns(lines, ANNOTATED_FIELDS).selectExpr(
        "line_id",
        "id",
        "text",
        "'twitter' AS source",
        "hate <=> '1' AS is_hate_speech",
        "aggressive <=> '1' AS is_aggressive",
        "concat('user_', id) AS author",
    )
