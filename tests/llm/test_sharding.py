"""Tests for external shuffling and sharding."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from atalaya.llm.queries import shuffled_shards
from atalaya.llm.rows import with_random_keys
from atalaya.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    get_executed_plan,
)
from tests.support import read_table_records


def assert_shards_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    }
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def get_ordered_doc_ids(sharded_df):
    return [
        row.doc_id
        for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    ]


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    docs_df = documents(spark, ((n, "text") for n in range(2003)))
    order = get_ordered_doc_ids(shuffle_into_shards(docs_df, 5, bucket_bytes=20_000))
    assert sorted(order) == list(range(2003))
    assert order == get_ordered_doc_ids(
        shuffle_into_shards(docs_df.repartition(7), 5, bucket_bytes=20_000)
    )
    reseeded_order = get_ordered_doc_ids(
        shuffle_into_shards(docs_df, 5, seed=1, bucket_bytes=20_000)
    )
    assert (
        np.abs(np.corrcoef([order, reseeded_order, range(2003)]) - np.eye(3)).max()
        < 0.1
    )
    assert 0.45 < (np.diff(order) > 0).mean() < 0.55


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = shuffle_into_shards(
        documents(spark, ((n, f"text {n}") for n in range(500))), 3, bucket_bytes=9000
    )
    assert_shards_balanced_and_contiguous(
        write_shards(sharded_df, tmp_path / "shards").collect(), 3
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [row["slot"] for row in rows] == list(range(167))
    assert all(row["text"] == f"text {row['doc_id']}" for row in rows)


def test_plan_shuffles_text_once_without_python_udfs(spark, sample_dir):
    plan = get_executed_plan(
        shuffle_into_shards(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), 8, bucket_bytes=2**18
        )
    )
    assert (
        plan.count("Exchange shufflepartitionid") == 1
        and "ReadSchema: struct<doc_id:bigint>" in plan
    )
    assert "Python" not in plan and "rangepartitioning" not in plan


def test_duplicate_rows_are_distributed_evenly_across_buckets(spark):
    duplicates_df = spark.range(25_000).selectExpr("1 AS doc_id", "'same' AS text")
    bucket_counts_df = (
        with_random_keys(duplicates_df, ["doc_id"], 0)
        .selectExpr("pmod(ticket, 10) AS bucket")
        .groupBy("bucket")
        .count()
    )
    sizes = [size for _, size in bucket_counts_df.collect()]
    assert sum(sizes) == 25_000 and max(sizes) < 2750


def test_bucket_size_accounts_for_large_extra_columns(spark):
    docs_df = spark.range(400).selectExpr(
        "id AS doc_id",
        "'short' AS text",
        "repeat('x', 5000) AS html",
        "array(repeat('y', 5000)) AS links",
    )
    sharded_df = shuffle_into_shards(docs_df, 2, bucket_bytes=500_000)
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in sharded_df.selectExpr("spark_partition_id()").collect()
    )
    assert (
        rows_per_partition.total() == 400
        and max(rows_per_partition.values()) * 10_000 < 1.5 * 500_000
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = shuffle_into_shards(
        make_edge_case_documents(spark), 20, bucket_bytes=100_000
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert_shards_balanced_and_contiguous(rows, 20)
    assert {(row.bucket, row.record, row["a.b"]) for row in rows} == {("theirs",) * 3}


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert (
        write_shards(
            shuffle_into_shards(documents(spark, []), 8), tmp_path / "shards"
        ).collect()
        == []
    )


def test_query_reports_size_and_checksum_for_every_document(spark, sample_dir):
    rows = shuffled_shards(spark, sample_dir).collect()
    texts_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_records(sample_dir, "documents")
    }
    assert {row[:3] for row in rows} == {
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in texts_by_id.items()
    }
    assert_shards_balanced_and_contiguous(rows, 8)
