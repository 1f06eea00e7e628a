"""Standalone jobs for the text preprocessing steps used in ingestion and corpus building."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, length

from atalaya.functions.text import (
    MAX_POST_LENGTH,
    html_to_text,
    count_language_markers,
    null_to_empty,
    truncate_text,
    collapse_whitespace,
    text_hash,
)
from atalaya.operators.layout import repartition_if_small, with_pushdown_barrier
from atalaya.sources.tables import read_table


def clean_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each HTML page to plain text, using the same rules as for federated statuses."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    return pages.select("page_id", html_to_text("html").alias("text"))


def shorten_texts(
    spark: SparkSession, data_dir: str, limit: int = MAX_POST_LENGTH
) -> DataFrame:
    """Collapse whitespace in each document and truncate at a word boundary if it exceeds ``limit`` characters."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")
    return documents.withColumn(
        "text", collapse_whitespace(null_to_empty("text"))
    ).select(
        "doc_id",
        truncate_text("text", limit).alias("short_text"),
        (length("text") > limit).alias("was_cut"),
    )


def spanish_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Spanish posts based on marker words and letters, ignoring the declared language."""
    posts = repartition_if_small(
        read_table(spark, data_dir, "raw_posts").select("msg_id", "text"), "msg_id"
    )
    return posts.select(
        "msg_id", count_language_markers("text").alias("language")
    ).select("msg_id", "language.*")


def dedup_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by case- and whitespace-normalized text, returning the first post and the copy count.

    Uses an aggregation so that heavily duplicated texts are combined map-side, before the shuffle.
    """
    posts = repartition_if_small(
        read_table(spark, data_dir, "raw_posts").select("msg_id", "source", "text"),
        "msg_id",
    )
    return (
        with_pushdown_barrier(posts, "text", collapse_whitespace("text"))
        .filter("text != ''")
        .groupBy(text_hash("text").alias("text_hash"))
        .agg(
            expr("min(struct(msg_id, source, text)) AS first"),
            count("*").alias("copies"),
        )
        .select("text_hash", "first.*", "copies")
    )
