"""From raw documents to packed training sequences.

Each stage reads the full output of the previous one. Cheap filters run first to reduce the input to
the more expensive stages, and each stage's output is materialised as Parquet before the next reads it.

    spark-submit --py-files atalaya.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from atalaya.filesystem import resolve_output_dir
from atalaya.llm.decontamination import drop_contaminated
from atalaya.llm.exact_dedup import drop_exact_duplicates
from atalaya.llm.memory import reduce_memory_usage
from atalaya.llm.near_dedup import drop_near_duplicates
from atalaya.llm.quality import drop_low_quality, train_quality_model
from atalaya.llm.queries import pack_documents
from atalaya.llm.rows import lower_ascii
from atalaya.llm.similarity import SimilarityConfig
from atalaya.llm.tables import read_table
from atalaya.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled documents. Without labels, keep all rows.

    Null and empty texts all get the same prediction. Duplicate rows and all columns are preserved.
    """
    reduce_memory_usage(spark)
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, a null id ranks lowest, and all columns are preserved.
    """
    reduce_memory_usage(spark)
    return drop_exact_duplicates(docs, lower_ascii)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each connected component.

    Two texts are connected if they share at least 80% of their five-word shingles.
    Texts with no words are always kept, null ids sort last, and all columns are preserved.
    """
    reduce_memory_usage(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Texts with no words are kept. Uncontaminated duplicate rows and all columns are preserved.
    """
    reduce_memory_usage(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document's tokens into training sequences, returning one row per document segment.

    Null or empty text becomes a single end token, duplicate rows are all packed, and other columns are ignored.
    """
    reduce_memory_usage(spark)
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output. Empty input yields no rows.

    Each stage writes its output to a new subdirectory of ``out_dir`` named after the stage.
    """
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(str(output_root / name))
        docs = spark.read.schema(result.schema).parquet(str(output_root / name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the results of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)
