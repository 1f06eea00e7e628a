"""Tests for loading and reclassifying the classified history, and incrementally updating its aggregates."""

import pytest
from pyspark.errors import PySparkException

from atalaya.filesystem import Location
from atalaya.functions.verdicts import ClassifierRules
from atalaya.operators.joins import BROADCAST_BYTES
from atalaya.plans import incremental
from atalaya.plans.authors_sql import UNRANKED_PROFILES_SQL
from atalaya.plans.compaction import compact_archive
from atalaya.plans.history import (
    describe_history,
    load_archive_folder,
    reclassify_archive,
)
from atalaya.plans.history_sql import ARCHIVED_POSTS_SQL, LOAD_CLASSIFIED_LOG_SQL
from atalaya.plans.incremental_sql import DAILY_TREND_SQL
from atalaya.sources.classified import (
    choose_history,
    decode_archive,
    load_history,
    deduplicate_posts,
)
from atalaya.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    records,
    run_duckdb_sql,
    read_table_records,
    write_table,
)


def test_load_archive_folder_skips_in_progress_files_and_malformed_lines(
    spark, data_dir, tmp_path
):
    # Only path components below the archive root can mark a file as in progress.
    archive_dir = tmp_path / "copy.inprogress"
    for row in read_table_records(data_dir, "archive_lines"):
        path = archive_dir / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(row["line"] + "\n")
    assert_matches_sql(
        load_archive_folder(spark, archive_dir), ARCHIVED_POSTS_SQL, data_dir
    )


def test_deduplicate_posts_is_idempotent(spark, awkward_dir):
    posts_df = deduplicate_posts(read_table(spark, awkward_dir, "classified_posts"))
    assert_same_rows(deduplicate_posts(posts_df), records(posts_df))


@pytest.mark.parametrize(
    ("mode", "log", "files", "provenance"),
    [
        ("auto", "full", "full", "log"),
        ("files", "full", "full", "files"),
        ("auto", "empty", "full", "files"),
        ("auto", "missing", "full", "files"),
        ("auto", "damaged", "full", "files"),
        ("log", "empty", "full", "none"),
        ("auto", "empty", "empty", "none"),
    ],
)
def test_history_source_selection(
    spark, awkward_dir, empty_dir, tmp_path, mode, log, files, provenance
):
    (tmp_path / "classified_posts.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    data_dirs = {
        "full": awkward_dir,
        "empty": empty_dir,
        "missing": tmp_path / "missing",
        "damaged": tmp_path,
    }
    history = choose_history(
        spark,
        mode,
        lambda: read_table(spark, data_dirs[log], "classified_posts"),
        lambda: decode_archive(read_table(spark, data_dirs[files], "archive_lines")),
    )
    sql = {"log": LOAD_CLASSIFIED_LOG_SQL, "files": ARCHIVED_POSTS_SQL}.get(provenance)
    assert describe_history(history).first()[:2] == (
        provenance,
        len(run_duckdb_sql(sql, awkward_dir)) if sql else 0,
    )
    assert (
        history.records.dtypes
        == read_table(spark, awkward_dir, "classified_posts").dtypes
    )


def test_load_history_raises_on_missing_log_in_log_mode_or_invalid_mode(
    spark, tmp_path
):
    with pytest.raises(PySparkException):
        load_history(spark, tmp_path, "log")
    with pytest.raises(ValueError):
        load_history(spark, tmp_path, "guess")


def test_each_reclassification_writes_new_version_of_all_posts(
    spark, awkward_dir, tmp_path
):
    reclassify_archive(spark, awkward_dir, tmp_path)
    reclassify_archive(spark, awkward_dir, tmp_path, ClassifierRules(review_above=2))
    first_df, second_df = (
        spark.read.parquet(str(version))
        for version in sorted((tmp_path / "history").iterdir())
    )
    assert (
        first_df.count()
        == second_df.count()
        == len(run_duckdb_sql(LOAD_CLASSIFIED_LOG_SQL, awkward_dir))
    )
    assert (
        not first_df.filter("needs_review").isEmpty()
        and second_df.filter("needs_review").isEmpty()
    )


@pytest.mark.parametrize(
    ("kind", "sql", "broadcast_bytes"),
    [
        (incremental.AuthorProfileTable, UNRANKED_PROFILES_SQL, 2**20),
        (incremental.DailyTrendTable, DAILY_TREND_SQL, -1),
    ],
    ids=["profiles", "daily trend"],
)
def test_merge_handles_replayed_overlapping_and_failed_batches(
    spark, awkward_dir, tmp_path, configure, monkeypatch, kind, sql, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    log_df = read_table(spark, awkward_dir, "classified_posts")
    table_dir = Location(spark, tmp_path)
    kind(table_dir).merge(log_df.filter("record_id < 300"))
    rows_before = records(kind(table_dir).read())

    kind(table_dir).merge(log_df.filter("record_id < 300"))
    failing_table = kind(table_dir)
    monkeypatch.setattr(
        failing_table,
        "finish",
        lambda df: df.selectExpr("*", "int(raise_error('broken')) AS broken"),
    )
    with pytest.raises(PySparkException):
        failing_table.merge(log_df.filter("record_id >= 300"))
    assert_same_rows(kind(table_dir).read(), rows_before)

    kind(table_dir).merge(log_df.filter("record_id BETWEEN 100 AND 900"))
    kind(table_dir).merge(log_df.filter("record_id > 900"))
    assert_matches_sql(kind(table_dir).read(), sql, awkward_dir)


def test_out_of_order_batches_do_not_drop_posts(spark, awkward_dir, tmp_path):
    log_df = deduplicate_posts(read_table(spark, awkward_dir, "classified_posts"))
    trend = incremental.DailyTrendTable(Location(spark, tmp_path))
    trend.merge(log_df.filter("record_id >= 600"))
    trend.merge(log_df.filter("record_id < 600"))
    assert_matches_sql(trend.read(), DAILY_TREND_SQL, awkward_dir)


def test_merge_deduplicates_posts_against_id_index(spark, awkward_dir, tmp_path):
    log_df = read_table(spark, awkward_dir, "classified_posts")
    trend = incremental.DailyTrendTable(Location(spark, tmp_path))
    trend.index.fan_in, trend.index.bucket_ids = 2, 30
    for batch_df in (
        log_df.filter("record_id < 300"),
        log_df.filter("record_id < 900"),
        log_df,
    ):
        trend.merge(batch_df)
    assert len(list(tmp_path.glob("counted_ids/*/bucket=*"))) > 1
    assert_matches_sql(trend.read(), DAILY_TREND_SQL, awkward_dir)


def test_compaction_reads_each_completed_file_once_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def write_archive_file(name, *days):
        file = tmp_path / "archive" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            "".join(
                f'{{"post_id": "p", "processed_at": "2025-03-{day}T10:00:00Z"}}\n'
                for day in days
            )
        )

    def compact():
        summary = compact_archive(spark, tmp_path).summary().collect()
        return {
            row.archive_date and row.archive_date.day: (row.records, row.source_files)
            for row in summary
        }

    assert compact() == {}
    write_archive_file("b/one [1].json", "01", "02", "02", "no such day")
    write_archive_file("b/two.inprogress.json", "01")
    assert compact() == {1: (1, 1), 2: (2, 1), None: (1, 1)}
    write_archive_file("a/late.json", "02")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "move_to", lambda *_: 1 / 0)
        compact()
    assert compact() == compact() == {1: (1, 1), 2: (3, 2), None: (1, 1)}
    _, second_version = sorted((tmp_path / "compacted_history").iterdir())
    assert [file.parent.name for file in second_version.rglob("*.parquet")] == [
        "day=2025-03-02"
    ]


def test_incremental_refresh_writes_only_affected_day_partitions(spark, tmp_path):
    def append_and_refresh(*posts):
        rows = [
            {
                "record_id": record_id,
                "post_id": post_id,
                "processed_at": f"2025-03-0{day}T10:00:00Z",
            }
            for record_id, post_id, day in posts
        ]
        data_dir = write_table(
            tmp_path, "classified_posts", rows, f"part-{posts[0][0]}"
        )
        trend_df = incremental.refresh_daily_trend(spark, data_dir, out_dir)
        return {row.report_date.day: row.total for row in trend_df.collect()}

    out_dir = tmp_path / "out"
    assert append_and_refresh((1, "a", 1), (2, "b", 2), (3, "c", 3)) == {
        1: 1,
        2: 1,
        3: 1,
    }
    assert append_and_refresh((4, "late", 1), (5, "b", 3)) == {1: 2, 2: 1, 3: 1}
    assert (
        spark.read.parquet(
            str(max((out_dir / "daily_trend" / "table").iterdir()))
        ).count()
        == 1
    )


def test_refresh_author_profiles(spark, data_dir, tmp_path):
    assert_matches_sql(
        incremental.refresh_author_profiles(spark, data_dir, tmp_path),
        UNRANKED_PROFILES_SQL,
        data_dir,
    )
