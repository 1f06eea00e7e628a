"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import make_edge_case_documents
from tests.support import read_table_records


def test_each_stage_removes_expected_injected_documents(spark, sample_dir, tmp_path):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_records(sample_dir, "labels")
        if row["quality"]
    }
    docs = read_table_records(sample_dir, "documents")
    words = " ".join(
        row["text"] for row in docs if row["doc_id"] in high_quality_ids
    ).split(" ")
    clean, exact_duplicate, near_duplicate, contaminated, low_quality = (
        " ".join(words[start::29][:300]) for start in range(5)
    )
    # The last injected text is synthetic and deliberately corrupted for this test.
    injected_texts = [
        clean,
        exact_duplicate,
        exact_duplicate.replace("e", "E", 1),
        near_duplicate,
        f"{near_duplicate} more",
    ]
    injected_texts += [
        f"{contaminated} {read_table_records(sample_dir, 'benchmark')[0]['text']}",
        low_quality.upper().replace(" ", "!! "),
    ]
    docs += [
        {**docs[0], "doc_id": -index, "text": text}
        for index, text in enumerate(injected_texts, 1)
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert (
        all(table.column_names == list(docs[0]) for table in stage_outputs[:-1])
        and "sequence_id" in packed_df.columns
    )
    ids_by_stage = [
        {row["doc_id"] for row in docs},
        *(set(table["doc_id"].to_pylist()) for table in stage_outputs),
    ]
    assert all(
        output_ids <= input_ids for input_ids, output_ids in pairwise(ids_by_stage)
    )
    removed_ids = [
        {doc_id for doc_id in input_ids - output_ids if doc_id < 0}
        for input_ids, output_ids in pairwise(ids_by_stage)
    ]
    assert removed_ids == [{-7}, {-3}, {-4}, {-6}, set()]


@pytest.mark.parametrize("condition", ["true", "false"])
def test_all_stages_handle_edge_case_and_empty_input(
    spark, sample_dir, tmp_path, condition
):
    docs_df = make_edge_case_documents(spark).filter(condition)
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    assert (
        docs_df.filter("piece = 0").count()
        == input_df.count()
        == input_df.select("doc_id", "text").distinct().count()
    )
