"""Tests for corpus job output files and for results that cannot be expressed in SQL."""

import random
from collections import Counter

import pytest

from atalaya.operators.corpus import cap_per_spec
from atalaya.plans import corpus
from atalaya.plans.corpus_sql import CORPUS_CANDIDATES_SQL
from tests.brute_force import parse_annotated_rows
from tests.support import (
    assert_same_rows,
    read_json_lines,
    records,
    run_duckdb_sql,
    read_table_records,
)


def select_candidates_sequentially(candidates, cap):
    """Deduplicate by hash and cap each spec, scanning (spec, position, hash) in order as a reference implementation."""
    selected, spec_counts = {}, Counter()
    for spec, position, digest in sorted(candidates):
        if digest not in selected and (cap == 0 or spec_counts[spec] < cap):
            selected[digest] = spec, position
            spec_counts[spec] += 1
    return set(selected.values())


def test_capped_corpus(spark, data_dir):
    candidates = records(run_duckdb_sql(CORPUS_CANDIDATES_SQL, data_dir))
    selected_keys = select_candidates_sequentially(
        [(row["spec_id"], row["row_index"], row["digest"]) for row in candidates], 100
    )
    columns = "spec_id", "row_index", "corpus_id", "text", "origin"
    selected_rows = [
        row for row in candidates if (row["spec_id"], row["row_index"]) in selected_keys
    ]
    expected = [{name: row[name] for name in columns} for row in selected_rows]
    assert_same_rows(corpus.capped_corpus(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("cap", "texts", "rows"), [(0, 20, 30), (1, 4, 6), (5, 22, 30), (1100, 4000, 2500)]
)
def test_cap_per_spec_deduplicates_texts_across_specs(spark, cap, texts, rows):
    rng = random.Random(cap)
    candidates = [
        (spec, row_id, str(rng.randrange(texts)))
        for spec in range(4)
        for row_id in range(rows)
    ]
    df = spark.createDataFrame(candidates, "spec_id bigint, row_id bigint, hash string")
    assert set(
        cap_per_spec(df, cap, 4).select("spec_id", "row_id").collect()
    ) == select_candidates_sequentially(candidates, cap)


def test_build_corpus_can_apply_cap_and_exclude_comments(spark, sample_dir):
    def collect_ids(df):
        return sorted(row.corpus_id for row in df.collect())

    ids_without_comments = collect_ids(
        corpus.build_corpus(spark, sample_dir, cap=7, with_comments=False)
    )
    assert ids_without_comments == collect_ids(
        corpus.capped_corpus(spark, sample_dir, cap=7)
    )
    assert set(ids_without_comments) < set(
        collect_ids(corpus.build_corpus(spark, sample_dir, cap=7))
    )


def test_build_corpus_replaces_corpus_and_writes_reports(
    spark, sample_dir, awkward_dir, tmp_path
):
    corpus.build_corpus(spark, sample_dir, tmp_path)
    rows = records(corpus.build_corpus(spark, awkward_dir, tmp_path))

    def get_latest_version(name):
        return max((tmp_path / name).iterdir())

    assert sorted(
        line["text"] for line in read_json_lines(get_latest_version("corpus"))
    ) == sorted(row["text"] for row in rows)
    assert any(
        "ñ" in file.read_text("utf-8")
        for file in get_latest_version("corpus").glob("*.json")
    )
    counts_by_origin = {
        line["origin"]: line["kept"]
        for line in read_json_lines(get_latest_version("kept_per_origin"))
    }
    assert counts_by_origin == Counter(row["origin"] for row in rows)
    skipped = {
        (line["dataset"], line["text_column"], line["reason"])
        for line in read_json_lines(get_latest_version("skipped_specs"))
    }
    assert skipped == {
        ("a/uno", "missing", "no such column"),
        ("b/nada", "text", "no such dataset"),
    }


def test_import_annotated_tsv_matches_csv_parser(spark, data_dir):
    assert_same_rows(
        corpus.import_annotated_tsv(spark, data_dir), parse_annotated_rows(data_dir)
    )


def test_import_appends_and_export_overwrites(spark, sample_dir, awkward_dir, tmp_path):
    row_counts = [
        corpus.import_annotated_tsv(spark, path, tmp_path).count()
        for path in (sample_dir, awkward_dir)
    ]
    assert len(read_json_lines(tmp_path / "annotated_corpus")) == sum(row_counts)
    corpus.export_reddit_bulk(spark, sample_dir, tmp_path)
    expected = records(corpus.export_reddit_bulk(spark, awkward_dir))
    assert_same_rows(corpus.export_reddit_bulk(spark, awkward_dir, tmp_path), expected)


def test_import_annotated_tsv_reads_text_file(spark, awkward_dir, tmp_path):
    file = tmp_path / "tweets.tsv"
    file.write_text(
        "".join(
            row["line"] + "\n"
            for row in read_table_records(awkward_dir, "annotated_lines")
        ),
        "utf-8",
    )
    imported_df = corpus.import_annotated_tsv(spark, "unused", files=file)
    assert_same_rows(
        imported_df.drop("line_id"),
        records(corpus.import_annotated_tsv(spark, awkward_dir).drop("line_id")),
    )
