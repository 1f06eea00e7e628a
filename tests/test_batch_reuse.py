"""A micro-batch's results are reused across all its outputs without recomputation."""

import json
from unittest.mock import Mock

import pytest

from atalaya.sources.tables import load_lexicon, stream_table
from atalaya.sources.topics import CLASSIFIED, TREND_METRICS
from atalaya.streaming import trends_sql
from atalaya.streaming.detector import HateDetector
from atalaya.streaming.job import Workspace
from atalaya.streaming.trends import TrendCounter
from tests.support import assert_matches_sql, records, write_table


@pytest.fixture
def trends(spark, tmp_path):
    return TrendCounter(Workspace(spark, tmp_path / "out"))


@pytest.fixture
def deliver(spark, trends, tmp_path):
    """Return a function that processes a batch of hate speech records sharing one id and asserts each is read once."""

    def run_batch(record_id, *timestamps):
        rows = [
            {"record_id": record_id, "processed_at": ts, "is_hate_speech": True}
            for ts in timestamps
        ]
        data_dir = write_table(tmp_path, "classified_posts", rows, f"part-{record_id}")
        with trends.running(stream_table(spark, data_dir, "classified_posts")) as query:
            query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        )

    return run_batch


def test_classified_backlog_is_published_before_other_writes_start(
    spark, awkward_dir, tmp_path
):
    detector = HateDetector(
        Workspace(spark, tmp_path), load_lexicon(spark, awkward_dir)
    )
    published = []

    def record_publish_state(*_, **__):
        published.append((tmp_path / "topics" / CLASSIFIED).exists())

    detector.archive.append = detector.counters.replace = detector.feed.replace = (
        record_publish_state
    )
    detector.catch_up(stream_table(spark, awkward_dir, "raw_messages"))
    assert published == [True] * 3


def test_new_day_partitions_are_published_without_being_read_back(trends, deliver):
    trends.publish = Mock(wraps=trends.publish)
    deliver(0, "2025-03-01T10:00:00", *["2025-03-02T10:00:00"] * 20)
    assert trends.topics.read(TREND_METRICS).count() == 12
    assert trends.publish.call_args.args[0].inputFiles() == []


def test_batch_can_mix_existing_days_new_days_and_missing_timestamps(
    trends, deliver, tmp_path
):
    deliver(
        0,
        "2025-03-01T09:00:00",
        *["2025-03-01T10:00:00"] * 9,
        "2025-03-01T23:59:30",
        *["2025-03-03T10:00:00"] * 9,
    )
    deliver(1, None, "not a time")
    deliver(
        2,
        None,
        *["2025-03-01T23:59:30"] * 40,
        "2025-03-02T10:00:00",
        *["2025-03-04T10:00:00"] * 30,
    )
    assert_matches_sql(
        trends.windows.read(), trends_sql.STREAM_TREND_COUNTER_SQL, tmp_path
    )
    assert_matches_sql(
        trends.peaks.read(), trends_sql.STREAM_PEAK_DETECTOR_SQL, tmp_path
    )

    payloads = [
        json.loads(message.payload)
        for message in trends.topics.read(TREND_METRICS).collect()
    ]
    payloads.sort(key=lambda window: (window["window_end"], window["total"]))
    totals = [
        window["total"]
        for window in records(trends.windows.read().orderBy("window_end"))
    ]
    assert (
        len(payloads) == 6 * (4 + 3)
        and list({row["window_end"]: row["total"] for row in payloads}.values())
        == totals
    )
    assert {
        len(list(day_dir.glob("part-*")))
        for day_dir in tmp_path.glob("out/serving/trend_counter/*/day=*")
    } == {1}
