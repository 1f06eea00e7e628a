"""Tests that the end-to-end pipeline reuses intermediate results instead of recomputing them."""

from unittest.mock import Mock

import pytest

from atalaya.operators import corpus
from atalaya.plans import batch, reports
from atalaya.plans.corpus import build_corpus
from atalaya.sources.topics import CLASSIFIED
from atalaya.streaming.rehearsal import datasets_to_reports
from tests.support import assert_same_rows, records, read_table_records, write_table

# These texts are synthetic test data.
SHARED_TEXT = "La plaza de la ciudad es para todos"
SPECIAL_CHARS_TEXT = 'El niño dijo que la "ruta" de \\ casa 🙂 es\x00 larga'
LONG_TEXT = "el debate de la noche " * 40


@pytest.fixture(scope="module")
def odd_dir(spark, awkward_dir, tmp_path_factory):
    """Write datasets and comments with null keys and texts, duplicate ids and overlapping texts."""
    folder = tmp_path_factory.mktemp("odd")
    split = {"dataset": "a/uno", "split_name": "train"}
    specs = [
        {**split, "spec_id": 1, "text_column": "text", "source": "twitter"},
        {**split, "spec_id": 2, "text_column": "headline"},
    ]
    rows = [
        {**split, "row_id": n, "text": text}
        for n, text in enumerate([SHARED_TEXT, SPECIAL_CHARS_TEXT, LONG_TEXT, None, ""])
    ]
    rows += [
        rows[0],
        {**split, "row_id": 8, "headline": f"{SHARED_TEXT} hoy"},
        {"row_id": 9, "text": f"{SHARED_TEXT} ayer"},
    ]
    bodies = [
        f"{SHARED_TEXT} los días",
        SHARED_TEXT.upper(),
        f" {SPECIAL_CHARS_TEXT} ",
        LONG_TEXT,
        None,
    ]
    comments = [{"fetch_id": n, "body": body} for n, body in enumerate(bodies)]
    write_table(folder, "dataset_specs", specs)
    write_table(folder, "dataset_rows", rows)
    write_table(folder, "reddit_comments", [*comments, comments[0]])
    return write_table(folder, "lexicon", read_table_records(awkward_dir, "lexicon"))


def assert_reconciles(result_df):
    assert set(
        result_df.select(
            "origin", "source", "corpus_texts", "posts", "source_total"
        ).collect()
    ) == {
        ("a/uno", "twitter", 3, 6, 6),
        ("a/uno", None, 1, None, None),
        (corpus.COMMENT_ORIGIN, "reddit", 2, 2, 2),
    }


def test_datasets_are_cleaned_once_and_log_is_decoded_once(spark, odd_dir, monkeypatch):
    for module, name in [
        (corpus, "dataset_candidates"),
        (corpus, "skipped_specs"),
        (reports, "materialize"),
    ]:
        monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
    result_df = datasets_to_reports(spark, odd_dir)
    assert_reconciles(result_df)
    assert corpus.dataset_candidates.call_count == corpus.skipped_specs.call_count == 1
    assert not [file for file in result_df.inputFiles() if CLASSIFIED in file]
    assert ["text"] not in [
        call.args[0].columns for call in reports.materialize.call_args_list
    ]


def test_counts_reconcile_when_shared_materialization_fails(
    spark, odd_dir, monkeypatch
):
    original_materialize = batch.materialize

    def fail_once(df):
        monkeypatch.setattr(batch, "materialize", original_materialize)
        raise OSError("outage made up for the test")

    monkeypatch.setattr(batch, "materialize", fail_once)
    assert_reconciles(datasets_to_reports(spark, odd_dir))


@pytest.mark.parametrize(
    ("data_dir", "cap"),
    [("odd_dir", 0), ("odd_dir", 1), ("empty_dir", 0)],
    indirect=["data_dir"],
)
def test_incremental_corpus_build_matches_full_rebuild(spark, data_dir, cap, tmp_path):
    base_df = build_corpus(spark, data_dir, tmp_path, cap, with_comments=False)
    extended_df = build_corpus(spark, data_dir, tmp_path, cap, base=base_df)
    assert_same_rows(extended_df, records(build_corpus(spark, data_dir, cap=cap)))
