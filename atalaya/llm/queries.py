"""Queries that run each corpus operator on its full input table with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from atalaya.filesystem import resolve_output_dir
from atalaya.llm.decontamination import find_contamination
from atalaya.llm.exact_dedup import find_exact_duplicates
from atalaya.llm.language import identify_language, train_language_model
from atalaya.llm.near_dedup import find_near_duplicates
from atalaya.llm.packing import pack_pieces
from atalaya.llm.pitman_yor import score_documents
from atalaya.llm.quality import score_quality, train_quality_model
from atalaya.llm.rows import lower_ascii
from atalaya.llm.sharding import shuffle_into_shards, write_shards
from atalaya.llm.similarity import SimilarityConfig
from atalaya.llm.tables import in_fold, read_table
from atalaya.llm.tokens import tokenize_pieces

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_shards: int = 8
) -> DataFrame:
    """Write the documents in random order to shards with equal row counts, and return a manifest of the rows."""
    sharded_df = shuffle_into_shards(
        read_table(spark, data_dir, "documents"), num_shards
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shards(
        sharded_df, resolve_output_dir(spark, out_dir) / "shards"
    ).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case, and mark the largest id in each group as kept."""
    normalized_text = lower_ascii(coalesce("text", lit(""))).alias("text")
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", normalized_text)
    duplicates_df = find_exact_duplicates(
        docs_df.withColumn("text_sha256", sha2("text", 256))
    )
    return duplicates_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard >= 0.8 on four-word shingles) and mark each group's smallest id as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a language model trained on 90% of the documents."""
    return score_documents(
        read_table(spark, data_dir, "documents"), learn=~in_fold(10, 0)
    )


def pack_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's sequence, offset and token id checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_pieces(
        docs_df, tokenizer_path, SEQUENCE_TOKENS, END_ID, drops_white_space=True
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokens into as few training sequences as possible, splitting only documents longer than a sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with one third of the labels held out."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = train_quality_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs_df, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus, and flag low-margin predictions."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    predictions_df = identify_language(
        docs_df, train_language_model(docs_df.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
    )
