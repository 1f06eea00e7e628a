"""A log's backlog is sorted by many small tasks, regardless of backlog or micro-batch size."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from atalaya.sources import arrivals
from atalaya.sources.tables import MAX_BYTES_PER_BATCH
from atalaya.streaming.ingest import stream_dedup_posts
from atalaya.streaming.ingest_sql import STREAM_DEDUP_POSTS_SQL
from atalaya.streaming.job import Workspace
from atalaya.streaming.trends import EventTimeTrends, stream_event_time_trends
from tests.support import assert_matches_sql, assert_same_rows, write_table

MIB = 1024 * 1024
NUM_ROWS = 4000


def backlog():
    """Shuffled ids with 40 MB of text in all. The texts are made up for the test: noise that hardly compresses."""
    rng = random.Random(7)
    return [
        (row_id, rng.randbytes(5000).hex())
        for row_id in rng.sample(range(NUM_ROWS), NUM_ROWS)
    ]


def assert_split_into_small_ranges(directory, key):
    files = sorted(directory.glob("*/part-*"), key=lambda file: file.stat().st_mtime_ns)
    ranges = [
        sorted(pq.read_table(file, columns=[key])[key].to_pylist()) for file in files
    ]
    assert [row_id for ids in ranges for row_id in ids] == list(range(NUM_ROWS))
    assert max(map(len, ranges)) < NUM_ROWS / 2


def test_raw_posts_backlog_is_sorted_by_multiple_tasks(spark, tmp_path):
    rows = [
        {"msg_id": n, "post_id": f"p{n % 900}" if n % 50 else None, "text": text}
        for n, text in backlog()
    ]
    data_dir = write_table(tmp_path, "raw_posts", rows)
    assert_matches_sql(
        stream_dedup_posts(spark, data_dir, tmp_path / "out"),
        STREAM_DEDUP_POSTS_SQL,
        data_dir,
    )
    assert_split_into_small_ranges(tmp_path / "out" / "ordered" / "raw_posts", "msg_id")


def test_classified_posts_backlog_is_sorted_by_multiple_tasks(spark, tmp_path):
    def timestamp_at(offset_seconds):
        return datetime(2025, 3, 1) + timedelta(seconds=offset_seconds)

    def expected_window(start):
        seconds = range(max(start, 0), min(start + 60, NUM_ROWS))
        counts = {
            "posts": len(seconds),
            "hate_count": sum(n % 7 == 0 for n in seconds),
            "terruco_count": 0,
        }
        return {
            "window_start": timestamp_at(start),
            "window_end": timestamp_at(start + 60),
        } | counts

    rows = [
        {
            "record_id": n,
            "sent_at": timestamp_at(n).isoformat(),
            "is_hate_speech": n % 7 == 0,
            "text": text,
        }
        for n, text in backlog()
    ]
    windows_df = stream_event_time_trends(
        spark, write_table(tmp_path, "classified_posts", rows), tmp_path / "out"
    )
    assert_same_rows(windows_df, map(expected_window, range(-50, NUM_ROWS, 10)))
    assert_split_into_small_ranges(
        tmp_path / "out" / "ordered" / "classified_posts", "record_id"
    )


@pytest.mark.parametrize("size", [400 * MIB, 6000 * MIB, 1_000_000 * MIB])
def test_range_size_is_bounded_for_any_backlog_or_batch_size(spark, configure, size):
    assert size / arrivals.range_count(spark, size) <= 16 * MIB
    configure(MAX_BYTES_PER_BATCH, size)
    assert size / arrivals.range_count(spark, size) <= 16 * MIB


def make_classified_post(record_id, text=None):
    sent_at = (datetime(2025, 3, 1) + timedelta(seconds=record_id)).isoformat()
    flags = {
        "is_hate_speech": record_id % 4 == 0,
        "is_terruco": record_id % 5 == 0 or None,
    }
    return {"record_id": record_id, "sent_at": sent_at, "text": text} | flags


def assert_each_post_counts_in_six_windows(windows_df, num_posts):
    totals = windows_df.selectExpr(
        "sum(posts)", "sum(hate_count)", "sum(terruco_count)"
    ).first()
    assert tuple(totals) == (6 * num_posts, 6 * num_posts // 4, 6 * num_posts // 5)


def test_event_time_trends_prunes_text_column_from_range_files(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "classified_posts",
        [make_classified_post(*post) for post in backlog()],
    )
    assert_each_post_counts_in_six_windows(
        stream_event_time_trends(spark, data_dir, tmp_path / "out"), NUM_ROWS
    )
    ordered_dir = tmp_path / "out" / "ordered" / "classified_posts"
    assert_split_into_small_ranges(ordered_dir, "record_id")
    assert (
        sum(file.stat().st_size for file in ordered_dir.glob("*/part-*"))
        < 100 * NUM_ROWS
    )


def test_pruning_text_column_does_not_increase_rows_per_batch(
    spark, tmp_path, configure
):
    data_dir = write_table(
        tmp_path,
        "classified_posts",
        [make_classified_post(*post) for post in backlog()],
    )
    configure(MAX_BYTES_PER_BATCH, 12 * MIB)
    workspace = Workspace(spark, tmp_path / "out")
    job = EventTimeTrends(workspace)
    with job.running(
        workspace.in_log_order(data_dir, "classified_posts", job.columns)
    ) as query:
        query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert sum(batch_sizes) == NUM_ROWS and max(batch_sizes) < NUM_ROWS / 2
    assert_each_post_counts_in_six_windows(
        job.closed_windows().unionByName(job.open_windows()), NUM_ROWS
    )


def test_ordered_log_resumes_with_fewer_columns_but_rejects_extra_columns(
    spark, tmp_path
):
    workspace = Workspace(spark, tmp_path / "out")
    data_dir = write_table(
        tmp_path, "classified_posts", [make_classified_post(n) for n in range(100)]
    )
    EventTimeTrends(workspace).catch_up(
        workspace.in_log_order(data_dir, "classified_posts")
    )
    write_table(
        tmp_path,
        "classified_posts",
        [make_classified_post(n) for n in range(100, 200)],
        "part-1",
    )
    assert_each_post_counts_in_six_windows(
        stream_event_time_trends(spark, data_dir, tmp_path / "out"), 200
    )
    with pytest.raises(ValueError, match="without author, text;"):
        workspace.in_log_order(
            data_dir, "classified_posts", ["sent_at", "text", "author"]
        )
