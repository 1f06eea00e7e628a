"""Tests for exact deduplication using chunk recipes (ordered lists of chunk IDs)."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from atalaya.llm.exact_dedup import (
    ChunkingConfig,
    build_chunk_recipes,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from atalaya.llm.queries import exact_copies
from atalaya.llm.queries_sql import EXACT_COPIES_SQL
from atalaya.llm.rows import lower_ascii
from atalaya.operators.joins import BROADCAST_BYTES
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, evaluate


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = generate_text(1, 20_000, "th re an so ly ku ne wh pi dz 😀 \n")
    original_chunks, shifted_chunks, uniform_chunks = evaluate(
        spark,
        [text, f"new {text}", "x" * 20_000],
        ChunkingConfig().chunks(col("value")),
    )
    assert "".join(original_chunks) == text and len(original_chunks) > 30
    assert len(set(original_chunks) - set(shifted_chunks)) <= 2
    assert list(map(len, uniform_chunks)) == [8192, 8192, 3616]


def test_chunk_ids_are_widened_on_collision(spark):
    docs_df = documents(spark, ((n, f"text {n % 100}") for n in range(200)))
    recipes = build_chunk_recipes(docs_df, ChunkingConfig(id_bytes=1)).collect()
    assert (
        len({bytes(row.recipe[0]) for row in recipes}) == 100
        and len(recipes[0].recipe[0]) > 1
    )


def test_texts_with_reordered_or_repeated_chunks_are_not_duplicates(spark):
    docs_df = documents(
        spark, [(1, "aaaabbbb"), (2, "bbbbaaaa"), (3, "aaaabbbb"), (4, "aaaabbbbbbbb")]
    )
    duplicates_df = find_exact_duplicates(
        docs_df, ChunkingConfig(shortest=4, longest=4)
    )
    assert sorted(duplicates_df.collect()) == [
        (1, 3, 2, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
    ]


def test_case_folding_is_ascii_only(spark):
    docs_df = documents(spark, enumerate(["Año", "aÑo", "año", "ABC", "abc", "abc "]))
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(docs_df, lower_ascii).collect()
    ) == [1, 2, 4, 5]


def test_keeps_one_row_per_text_for_edge_cases(spark):
    rows = (
        find_exact_duplicates(make_edge_case_documents(spark))
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6, None, 7, 7)]
    empty_text_rows = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    assert Counter(map(tuple, rows)) == Counter(
        [*unique_rows, *empty_text_rows, (-8, -8, 3, True), *[(-8, -8, 3, False)] * 2]
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_removes_duplicates_and_preserves_schema(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES, broadcast_bytes)
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        {row for row in make_edge_case_rows() if row[1] is not None}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(exact_copies(spark, sample_dir), EXACT_COPIES_SQL, sample_dir)
