"""The headline history sorts the latency log only once, regardless of its contents."""

from datetime import datetime, timedelta, timezone

import pytest

from atalaya.sources.tables import empty_table
from atalaya.streaming.headline import RecordingLatencyMonitor, headline_history
from atalaya.streaming.job import Workspace
from atalaya.streaming.trends import PEAK_SCHEMA, TREND_WINDOW_SCHEMA
from tests.support import records

# Half an hour before daylight saving time ends in the session time zone.
START_TIME = datetime(2025, 11, 2, 4, tzinfo=timezone.utc)


@pytest.fixture
def history(spark, tmp_path):
    """Return a function that builds the history from (id, topic, partition, seconds after START_TIME, latency)."""

    def build_history(*messages):
        log = RecordingLatencyMonitor(Workspace(spark, tmp_path)).log
        rows = [
            (
                *keys,
                None if secs is None else START_TIME + timedelta(seconds=secs),
                float(ms),
            )
            for *keys, secs, ms in messages
        ]
        log.append(spark.createDataFrame(rows, log.schema), "all")
        return headline_history(
            log.read(),
            empty_table(spark, TREND_WINDOW_SCHEMA),
            empty_table(spark, PEAK_SCHEMA),
        )

    return build_history


def get_stats_by_minute(history_df):
    """Return (topic, partition, mean, p95, violations) keyed by minutes since START_TIME."""
    rows = [tuple(row.values()) for row in records(history_df)]
    return {
        (row[0] - START_TIME.replace(tzinfo=None)) // timedelta(minutes=1): row[1:6]
        for row in rows
    }


def test_log_is_sorted_once_without_self_join(history, capsys):
    history((1, "a", 0, 10, 100), (2, "a", 0, 70, 300)).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 2 and "Join [message_id" not in plan


def test_null_keys_form_groups_and_messages_without_id_or_timestamp_only_affect_totals(
    history,
):
    history_df = history(
        (None, "a", 0, 10, 3000),
        (1, "a", 0, None, 6000),
        (2, "a", 0, 70, 0),
        (3, None, 0, 130, 100),
        (4, "a", None, 190, 2500),
        (5, None, None, 250, 7),
        (6, "a", None, 3790, 500),
    )
    assert get_stats_by_minute(history_df) == {
        2: ("a", 0, 3000, 0, 2),
        3: (None, 0, 100, 100, 0),
        4: ("a", None, 2500, 2500, 0),
        5: (None, None, 7, 7, 0),
        64: ("a", None, 1500, 500, 1),
    }


def test_messages_with_duplicate_ids_are_all_counted_and_report_max_mean(history):
    duplicate = 2, "a", 0, 70, 3000
    history_df = history(
        (1, "a", 0, 10, 9000),
        duplicate,
        duplicate,
        (3, "b", 0, 130, 10),
        (3, "c", 0, 190, 20),
    )
    assert get_stats_by_minute(history_df) == {
        1: ("a", 0, 9000, 9000, 0),
        2: ("a", 0, 6000, 3000, 2),
        3: ("b", 0, 20, 20, 0),
        4: ("c", 0, 20, 20, 0),
    }


def test_empty_log_returns_empty_history(history):
    assert get_stats_by_minute(history()) == {}
