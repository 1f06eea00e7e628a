"""Test that streaming results and outputs are consistent across batch boundaries, restarts and replays."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.errors import StreamingQueryException

from atalaya.cli import discover_jobs
from atalaya.plans import common_sql
from atalaya.plans.keywords_sql import explode_words
from atalaya.plans.text_analysis_sql import with_verdicts
from atalaya.schemas import MESSAGE
from atalaya.sources.classified import read_archive
from atalaya.sources.tables import (
    MAX_BYTES_PER_BATCH,
    load_lexicon,
    read_table,
    stream_table,
)
from atalaya.sources.topics import CLASSIFIED, RAW_TOPICS
from atalaya.streaming import (
    counters_sql,
    detector_sql,
    ingest,
    ingest_sql,
    latency_sql,
    suite_sql,
    trends_sql,
)
from atalaya.streaming.counters import stream_running_totals
from atalaya.streaming.detector import HateDetector
from atalaya.streaming.headline import current_headline
from atalaya.streaming.job import StreamJob, Workspace
from atalaya.streaming.keywords import FrequentKeywords
from atalaya.streaming.panels import live_dashboard
from atalaya.streaming.suite import MonitoringSuite
from atalaya.streaming.trends import EventTimeTrends
from atalaya.streaming.wall_clock import stream_wall_clock_latency
from tests.brute_force import expected_sent_statuses
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    records,
    run_duckdb_sql,
    get_reference_sql,
    read_table_records,
    read_topic_messages,
    write_table,
)

NUM_CHUNKS = 3


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job once per chunk of its streamed tables; the second run crashes after writing its batch."""
    original_start = StreamJob.start

    def start_and_crash(job, stream):
        original_write = job.write

        def write_and_crash(batch_df, batch_id):
            original_write(batch_df, batch_id)
            raise RuntimeError("crash made up for the test")

        job.write = write_and_crash
        return original_start(job, stream)

    def run(job, *streamed_tables):
        data_dir = tmp_path / "data"
        out_dir = tmp_path / "out"
        for name in {"lexicon", "classified_posts"} - set(streamed_tables):
            write_table(data_dir, name, read_table_records(awkward_dir, name))
        for chunk in range(NUM_CHUNKS):
            for name in streamed_tables:
                rows = sorted(
                    read_table_records(awkward_dir, name),
                    key=lambda row: next(iter(row.values())),
                )
                chunk_rows = rows[
                    chunk
                    * len(rows)
                    // NUM_CHUNKS : (chunk + 1)
                    * len(rows)
                    // NUM_CHUNKS
                ]
                write_table(data_dir, name, chunk_rows, f"part-{chunk}")
            if chunk == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made up"
                ):
                    patch.setattr(StreamJob, "start", start_and_crash)
                    job(spark, str(data_dir), str(out_dir))
            else:
                result_df = job(spark, str(data_dir), str(out_dir))
        return result_df

    return run


def read_payloads(spark, out_dir, topic):
    return [
        json.loads(message["payload"])
        for message in read_topic_messages(spark, out_dir, topic)
    ]


def read_serving_table(spark, out_dir, table):
    return records(
        spark.read.parquet(str(max((out_dir / "serving" / table).iterdir())))
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("ingest_reddit", "reddit_comments"),
        ("ingest_chat", "chat_lines"),
        ("stream_dedup_posts", "raw_posts"),
        ("stream_topic_recent", "raw_posts"),
        ("stream_tfidf_keywords", "raw_posts"),
        ("stream_running_totals", "classified_posts"),
        ("stream_source_volume", "classified_posts"),
        ("stream_throughput_per_minute", "classified_posts"),
        ("stream_rate_per_second", "classified_posts"),
        ("stream_counter_expiry", "classified_posts"),
        ("stream_live_feed", "classified_posts"),
        ("stream_latency_monitor", "raw_messages"),
        ("raw_to_daily_report", "raw_messages"),
        ("run_streaming_jobs", "raw_messages"),
    ],
)
def test_results_are_unchanged_by_restarts_and_batch_replay(
    interrupted, awkward_dir, name, table
):
    job = discover_jobs()[name]
    assert_matches_sql(interrupted(job, table), get_reference_sql(job), awkward_dir)


def test_trend_outputs(spark, interrupted, awkward_dir, tmp_path):
    peaks_df = interrupted(discover_jobs()["stream_peak_detector"], "classified_posts")
    assert_matches_sql(peaks_df, trends_sql.STREAM_PEAK_DETECTOR_SQL, awkward_dir)
    out_dir = tmp_path / "out"
    windows = records(
        run_duckdb_sql(
            f"FROM ({trends_sql.STREAM_TREND_COUNTER_SQL}) ORDER BY window_end",
            awkward_dir,
        )
    )
    assert read_serving_table(spark, out_dir, "newest_trend_window") == [
        windows[-1] | {"recency": 1}
    ]
    assert read_serving_table(spark, out_dir, "newest_trend_peak") == [
        max(records(peaks_df), key=lambda peak: peak["window_end"])
    ]
    published = sorted(
        read_payloads(spark, out_dir, "metrics-trends"),
        key=lambda row: (row["window_end"], row["total"]),
    )
    assert list({row["window_end"]: row["total"] for row in published}.values()) == [
        row["total"] for row in windows
    ]


def test_late_records_can_retract_a_peak(spark, tmp_path):
    def append_and_count_peaks(first_id, processed_at, count):
        rows = [
            {
                "record_id": first_id + n,
                "processed_at": processed_at,
                "is_hate_speech": True,
            }
            for n in range(count)
        ]
        data_dir = write_table(tmp_path, "classified_posts", rows, f"part-{first_id}")
        return discover_jobs()["stream_peak_detector"](
            spark, data_dir, tmp_path / "out"
        ).count()

    assert append_and_count_peaks(0, "2025-03-01T10:00:00", 1) == 0
    assert append_and_count_peaks(100, "2025-03-01T12:00:00", 20) > 0
    assert append_and_count_peaks(200, "2025-03-01T10:00:00", 19) == 0
    assert read_serving_table(spark, tmp_path / "out", "newest_trend_peak") == []


def test_burst_outputs(spark, interrupted, awkward_dir, tmp_path):
    alerts_df = interrupted(discover_jobs()["stream_burst_alerts"], "classified_posts")
    assert_matches_sql(alerts_df, trends_sql.STREAM_BURST_ALERTS_SQL, awkward_dir)
    sorted_alerts = sorted(
        records(alerts_df), key=lambda alert: alert["window_end"], reverse=True
    )
    expected = [
        alert | {"recency": rank} for rank, alert in enumerate(sorted_alerts[:50], 1)
    ]
    assert_same_rows(
        read_serving_table(spark, tmp_path / "out", "newest_burst_alerts"), expected
    )
    assert len(
        {
            alert["window_end"]
            for alert in read_payloads(spark, tmp_path / "out", "alerts-bursts")
        }
    ) == len(sorted_alerts)


def test_sla_outputs(spark, interrupted, awkward_dir, tmp_path):
    alerts_df = interrupted(discover_jobs()["stream_sla_alerts"], "raw_messages")
    assert_matches_sql(alerts_df, latency_sql.STREAM_SLA_ALERTS_SQL, awkward_dir)
    sorted_alerts = sorted(
        records(alerts_df), key=lambda alert: alert["alerted_at"], reverse=True
    )
    assert len(sorted_alerts) > 50
    expected = [
        alert | {"recency": rank} for rank, alert in enumerate(sorted_alerts[:50], 1)
    ]
    assert_same_rows(
        read_serving_table(spark, tmp_path / "out", "sla_alerts_newest_alerts"),
        expected,
    )


def test_topic_classifier_outputs(spark, interrupted, awkward_dir, tmp_path):
    job = discover_jobs()["stream_topic_classifier"]
    events_df = interrupted(job, "raw_messages")
    assert_matches_sql(events_df, get_reference_sql(job), awkward_dir)
    out_dir = tmp_path / "out"
    counts = Counter(topic for event in events_df.collect() for topic in event.topics)
    assert {
        row["topic"]: row["posts"]
        for row in read_serving_table(spark, out_dir, "topic_counts")
    } == counts
    example_counts = Counter(
        row["topic"] for row in read_serving_table(spark, out_dir, "topic_examples")
    )
    assert example_counts == {topic: min(count, 20) for topic, count in counts.items()}
    quarantined_count = (
        spark.read.option("recursiveFileLookup", True)
        .parquet(str(out_dir / "quarantine"))
        .count()
    )
    assert quarantined_count + events_df.count() == len(
        read_table_records(awkward_dir, "raw_messages")
    )


def test_ingest_mastodon(spark, data_dir):
    assert_same_rows(
        ingest.ingest_mastodon(spark, data_dir), expected_sent_statuses(data_dir)
    )


def test_statuses_are_keyed_by_id_and_published_once_across_restarts(
    spark, interrupted, awkward_dir, tmp_path
):
    expected = expected_sent_statuses(awkward_dir)
    assert_same_rows(interrupted(ingest.ingest_mastodon, "mastodon_statuses"), expected)
    keys = [
        message["msg_key"]
        for message in read_topic_messages(spark, tmp_path / "out", "raw-tweets")
    ]
    assert sorted(keys) == sorted(post["post_id"] for post in expected)


def test_ingest_reddit_deduplicates_across_batches(spark, tmp_path, awkward_dir):
    comments = read_table_records(awkward_dir, "reddit_comments")
    for chunk in range(2):
        data_dir = write_table(tmp_path, "reddit_comments", comments, f"part-{chunk}")
        published_df = ingest.ingest_reddit(spark, data_dir, tmp_path / "out")
    assert_matches_sql(published_df, ingest_sql.INGEST_REDDIT_SQL, awkward_dir)


def test_live_sources_to_verdicts(interrupted, awkward_dir, tmp_path):
    statuses = [
        {"text": post["text"], "received_at": post["sent_at"]}
        for post in expected_sent_statuses(awkward_dir)
    ]
    posts_sql = f"""(
        SELECT 'mastodon' AS source, text, {common_sql.to_utc("received_at")} AS sent_at
        FROM '{write_table(tmp_path, "raw_posts", statuses)}/raw_posts.parquet/*.parquet'
        UNION ALL SELECT source, text, sent_at FROM ({ingest_sql.INGEST_REDDIT_SQL})
        UNION ALL SELECT source, text, sent_at FROM ({ingest_sql.INGEST_CHAT_SQL}))"""
    sql = f"""
        SELECT source, sent_at::date AS post_date, count(*) AS total, {common_sql.HATE_COUNT},
            {common_sql.TERRUCO_COUNT}, {common_sql.count_where(common_sql.IS_DISCRIMINATORY)} AS discrimination_count,
            avg(toxicity_score) AS avg_toxicity
        FROM {with_verdicts(posts_sql)} GROUP BY ALL"""
    result_df = interrupted(
        ingest.live_sources_to_verdicts,
        "mastodon_statuses",
        "reddit_comments",
        "chat_lines",
    )
    assert_matches_sql(result_df, sql, awkward_dir)


def assert_event_time_bounds(result_df, data_dir):
    events_sql = f"""(
        SELECT *, coalesce(sent < max(sent) OVER (ORDER BY record_id) - INTERVAL 5 SECONDS, false) AS late
        FROM (SELECT *, {common_sql.parse_timestamp("sent_at")} AS sent FROM classified_posts) WHERE sent IS NOT NULL)"""

    def count_by_window(condition):
        sql = f"""
            SELECT window_start, window_end, count(*) AS posts, {common_sql.HATE_COUNT}, {common_sql.TERRUCO_COUNT}
            FROM {trends_sql.explode_sliding_windows(events_sql, "sent")} WHERE {condition} GROUP BY ALL"""
        return {
            row["window_start"]: row for row in records(run_duckdb_sql(sql, data_dir))
        }

    on_time_counts = count_by_window("NOT late")
    all_counts = count_by_window("true")
    windows = records(result_df)
    starts = {window["window_start"] for window in windows}
    assert (
        len(starts) == len(windows)
        and on_time_counts.keys() <= starts <= all_counts.keys()
    )
    for window in windows:
        start = window["window_start"]
        assert window["window_end"] == start + timedelta(seconds=60)
        for metric in ("posts", "hate_count", "terruco_count"):
            assert (
                on_time_counts.get(start, {metric: 0})[metric]
                <= window[metric]
                <= all_counts[start][metric]
            )


def test_event_time_trends_count_all_on_time_posts(spark, data_dir):
    assert_event_time_bounds(
        discover_jobs()["stream_event_time_trends"](spark, data_dir), data_dir
    )


def test_event_time_windows_are_published_once_and_evicted_from_state(
    spark, interrupted, awkward_dir, tmp_path
):
    assert_event_time_bounds(
        interrupted(discover_jobs()["stream_event_time_trends"], "classified_posts"),
        awkward_dir,
    )
    assert (
        EventTimeTrends(Workspace(spark, tmp_path / "out")).open_windows().count() <= 7
    )


def expected_keyword_counts(data_dir):
    words_sql = explode_words(
        "(FROM classified_posts WHERE is_hate_speech)", "record_id"
    )
    return Counter(
        row["word"]
        for row in records(
            run_duckdb_sql(f"FROM {words_sql} WHERE length(word) > 3", data_dir)
        )
    )


@pytest.mark.parametrize(
    "data_dir", ["large_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_top_keyword_estimates_are_within_error_bound(spark, data_dir):
    counts = expected_keyword_counts(data_dir)
    top_keywords = discover_jobs()["approx_top_keywords"](spark, data_dir).collect()
    assert (
        len({row.word for row in top_keywords})
        == len(top_keywords)
        == min(50, len(counts))
    )
    max_excluded_count = max(
        (counts[word] for word in counts.keys() - {row.word for row in top_keywords}),
        default=0,
    )
    for row in top_keywords:
        assert (
            row.total_uses == counts.total()
            and abs(row.estimate - counts[row.word]) <= counts.total() / 1000
        )
        assert max_excluded_count <= counts[row.word] + counts.total() / 500


def test_small_keyword_sketch_keeps_error_bound_across_restarts(
    spark, interrupted, awkward_dir
):
    def build_sketch(spark, data_dir, out_dir):
        job = FrequentKeywords(Workspace(spark, out_dir), counters=9)
        return job.catch_up(
            stream_table(spark, data_dir, "classified_posts")
        ).summary.read()

    sketch_rows = interrupted(build_sketch, "classified_posts").collect()
    counts = expected_keyword_counts(awkward_dir)
    estimates = Counter({row.word: row.estimate for row in sketch_rows})
    assert len(sketch_rows) == 9 and {row.total_uses for row in sketch_rows} == {
        counts.total()
    }
    assert all(
        0 <= counts[word] - estimates[word] <= counts.total() / 10 for word in counts
    )


def fail(*_, **__):
    raise OSError("outage made up for the test")


def test_detector_outputs_reconcile_after_crash_and_serving_outage(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    lexicon = load_lexicon(spark, awkward_dir)
    input_log = workspace.log("inbox", MESSAGE)
    messages_df = read_table(spark, awkward_dir, "raw_messages")

    input_log.append(messages_df.filter("message_id < 400"), "first")
    crashing_detector = HateDetector(workspace, lexicon)
    crashing_detector.archive.append = fail
    with pytest.raises(StreamingQueryException):
        crashing_detector.catch_up(input_log.stream())
    assert read_archive(
        spark, crashing_detector.archive.folder
    ).isEmpty() and crashing_detector.counters.has_reached(0)

    input_log.append(messages_df.filter("message_id BETWEEN 400 AND 999"), "second")
    degraded_detector = HateDetector(workspace, lexicon)
    degraded_detector.counters.replace = degraded_detector.feed.position = fail
    assert (
        not degraded_detector.catch_up(input_log.stream())
        .reconcile()
        .filter("archived > counted")
        .isEmpty()
    )

    input_log.append(messages_df.filter("message_id >= 1000"), "third")
    detector = HateDetector(workspace, lexicon).catch_up(input_log.stream())
    assert_matches_sql(
        detector.reconcile(), detector_sql.RECONCILED_OUTPUTS_SQL, awkward_dir
    )
    archived_rows = detector.archive.read().collect()
    assert read_archive(spark, detector.archive.folder).count() == len(archived_rows)
    assert_feed_has_latest_posts(detector)


def assert_feed_has_latest_posts(detector):
    toxic_df = (
        detector.archive.read()
        .filter("is_hate_speech OR is_terruco")
        .orderBy("processed_at", "message_id")
    )
    feed_rows = detector.feed.read().orderBy("recency", ascending=False).collect()
    assert feed_rows and [row.record_id for row in feed_rows] == [
        row.message_id for row in toxic_df.collect()[-100:]
    ]


def test_restart_without_new_input_repairs_serving_tables(spark, awkward_dir, tmp_path):
    workspace = Workspace(spark, tmp_path)
    lexicon = load_lexicon(spark, awkward_dir)
    degraded_detector = HateDetector(workspace, lexicon)
    degraded_detector.counters.replace = degraded_detector.feed.replace = fail
    assert (
        degraded_detector.catch_up(stream_table(spark, awkward_dir, "raw_messages"))
        .counters.read()
        .isEmpty()
    )
    detector = HateDetector(workspace, lexicon).catch_up(
        stream_table(spark, awkward_dir, "raw_messages")
    )
    assert_matches_sql(
        detector.reconcile(), detector_sql.RECONCILED_OUTPUTS_SQL, awkward_dir
    )
    assert_feed_has_latest_posts(detector)


def test_producers_can_share_raw_topics(spark, awkward_dir, tmp_path):
    for _ in range(2):
        discover_jobs()["publish_corpus"](spark, awkward_dir, tmp_path)
    assert_matches_sql(
        ingest.ingest_reddit(spark, awkward_dir, tmp_path),
        ingest_sql.INGEST_REDDIT_SQL,
        awkward_dir,
    )
    assert_matches_sql(
        ingest.ingest_chat(spark, awkward_dir, tmp_path),
        ingest_sql.INGEST_CHAT_SQL,
        awkward_dir,
    )
    assert_same_rows(
        ingest.ingest_mastodon(spark, awkward_dir, tmp_path),
        expected_sent_statuses(awkward_dir),
    )
    ids = [
        message["message_id"]
        for message in read_topic_messages(spark, tmp_path, *RAW_TOPICS)
    ]
    assert len(set(ids)) == len(ids)
    workspace = Workspace(spark, tmp_path)
    detector = HateDetector(workspace, load_lexicon(spark, awkward_dir))
    partitions = (
        detector.catch_up(workspace.follow(*RAW_TOPICS, start="earliest"))
        .reconcile()
        .collect()
    )
    assert all(row.archived == row.published == row.counted for row in partitions)
    assert sum(row.archived for row in partitions) == len(ids)
    assert_feed_has_latest_posts(detector)


def test_running_detector_compacts_small_files_into_one_per_batch(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(spark, tmp_path, interval="200 milliseconds")
    input_log = workspace.log("inbox", MESSAGE)
    input_log.append(
        read_table(spark, awkward_dir, "raw_messages").repartition(5), "five files"
    )
    original_conf = spark.conf.getAll
    detector = HateDetector(workspace, load_lexicon(spark, awkward_dir)).catch_up(
        input_log.stream()
    )
    (archive_file,) = tmp_path.glob("archive/*/part-*")
    published = [row.payload for row in workspace.topics.read(CLASSIFIED).collect()]
    assert sorted(archive_file.read_text().split("\n")[:-1]) == sorted(published)
    assert_matches_sql(
        detector.reconcile(), detector_sql.RECONCILED_OUTPUTS_SQL, awkward_dir
    )
    assert spark.conf.getAll == original_conf


def test_suite_runs_until_stopped(spark, awkward_dir, tmp_path):
    suite = MonitoringSuite(
        Workspace(spark, tmp_path, interval="200 milliseconds"),
        load_lexicon(spark, awkward_dir),
    )
    stop_event = Event()
    runner = Thread(
        target=suite.run,
        args=(stream_table(spark, awkward_dir, "raw_messages"), stop_event),
    )
    runner.start()
    for _ in range(600):
        if (
            len(list(tmp_path.glob("checkpoints/*/commits/0"))) == 5
            or not runner.is_alive()
        ):
            break
        runner.join(0.5)
    active_query_count = len(spark.streams.active)
    stop_event.set()
    runner.join()
    assert active_query_count == 5 and not spark.streams.active
    assert_matches_sql(
        suite.output_totals(), suite_sql.RUN_STREAMING_JOBS_SQL, awkward_dir
    )


def test_live_dashboard_panels_match_detector_output(spark, awkward_dir):
    panels = {}
    for row in live_dashboard(spark, awkward_dir).collect():
        panels.setdefault(row.panel, []).append(json.loads(row.entry))
    posts = records(run_duckdb_sql(detector_sql.STREAM_HATE_DETECTOR_SQL, awkward_dir))
    expected_sizes = {
        "metrics": 1,
        "live_feed": 20,
        "topics": 8,
        "timeline": 30,
        "timeline_trend": 5,
    }
    assert {name: len(panels[name]) for name in expected_sizes} == expected_sizes
    assert {alert["alert_type"] for alert in panels["alerts"]} == {
        "BURST_DETECTED",
        "SLA_VIOLATION",
    }
    (metrics,) = panels["metrics"]
    assert (metrics["total_processed"], metrics["hate_count"]) == (
        len(posts),
        sum(p["is_hate_speech"] for p in posts),
    )
    last_window_end = datetime.fromisoformat(metrics["window_end"]).replace(tzinfo=None)
    assert (
        timedelta(0)
        <= max(post["processed_at"] for post in posts) - last_window_end
        < timedelta(seconds=10)
    )
    volumes = Counter(("source", post["source"] or "unknown") for post in posts)
    volumes += Counter(("origin", post["origin"]) for post in posts if post["origin"])
    assert {
        (entry["dimension"], entry["name"]): entry["posts"]
        for entry in panels["sources"]
    } == volumes
    timeline_end = max(post["processed_at"] for post in posts).replace(
        microsecond=0
    ) - timedelta(seconds=1)
    expected_count = sum(
        timeline_end - timedelta(seconds=60) <= post["processed_at"] < timeline_end
        for post in posts
    )
    assert sum(2 * point["total"] for point in panels["timeline"]) == expected_count


def test_batch_size_limit_splits_backlog_into_micro_batches(
    spark, awkward_dir, tmp_path, configure
):
    configure(MAX_BYTES_PER_BATCH, 1)
    rows = read_table_records(awkward_dir, "classified_posts")
    for chunk in range(NUM_CHUNKS):
        data_dir = write_table(
            tmp_path, "classified_posts", rows[chunk::NUM_CHUNKS], f"part-{chunk}"
        )
    totals_df = stream_running_totals(spark, data_dir, tmp_path / "out")
    assert_matches_sql(totals_df, counters_sql.STREAM_RUNNING_TOTALS_SQL, awkward_dir)
    assert (
        len(list((tmp_path / "out" / "serving" / "running_totals").iterdir()))
        == NUM_CHUNKS
    )


@pytest.fixture(scope="module")
def scrambled_dir(spark, awkward_dir, tmp_path_factory):
    """Write the input tables with IDs interleaved across files; the file with the lowest ID has the latest mtime."""
    data_dir = tmp_path_factory.mktemp("scrambled")
    write_table(data_dir, "lexicon", read_table_records(awkward_dir, "lexicon"))
    for name in (
        "raw_posts",
        "raw_messages",
        "classified_posts",
        "reddit_comments",
        "mastodon_statuses",
        "chat_lines",
    ):
        rows = sorted(
            read_table_records(awkward_dir, name),
            key=lambda row: next(iter(row.values())),
        )
        for chunk in range(NUM_CHUNKS):
            write_table(data_dir, name, rows[chunk::NUM_CHUNKS], f"part-{chunk}")
            os.utime(
                data_dir / f"{name}.parquet" / f"part-{chunk}.parquet",
                (1e9 - chunk, 1e9 - chunk),
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedup_posts",
        "ingest_reddit",
        "ingest_mastodon",
        "live_sources_to_verdicts",
        "stream_event_time_trends",
        "stream_latency_monitor",
        "stream_headline_expiry",
    ],
)
def test_results_are_unchanged_by_file_order_and_batch_size(
    spark, awkward_dir, scrambled_dir, tmp_path, configure, name
):
    job = discover_jobs()[name]
    expected = records(
        run_duckdb_sql(get_reference_sql(job), awkward_dir)
        if get_reference_sql(job)
        else job(spark, awkward_dir)
    )
    file_sizes = [
        file.stat().st_size
        for file in Path(scrambled_dir).glob("raw_messages.parquet/*")
    ]
    configure(
        MAX_BYTES_PER_BATCH,
        sum(file_sizes) - 1 if name == "stream_headline_expiry" else 1,
    )
    result_df = job(spark, scrambled_dir, tmp_path)
    if name == "stream_event_time_trends":
        assert_event_time_bounds(result_df, awkward_dir)
    else:
        assert_same_rows(result_df, expected)
    assert list(tmp_path.glob("checkpoints/*/commits/1"))


def test_batch_rewrites_only_affected_day_partitions(spark, tmp_path):
    def append_and_check_peaks(first_id, *days):
        timestamps = (f"2025-03-{day:02d}T23:59:30" for day in days)
        rows = [
            {"record_id": n, "processed_at": ts, "is_hate_speech": True}
            for n, ts in enumerate(timestamps, first_id)
        ]
        data_dir = write_table(tmp_path, "classified_posts", rows, f"part-{first_id}")
        peaks_df = discover_jobs()["stream_peak_detector"](
            spark, data_dir, tmp_path / "out"
        )
        assert_matches_sql(peaks_df, trends_sql.STREAM_PEAK_DETECTOR_SQL, data_dir)

    append_and_check_peaks(0, *range(1, 31), *[3] * 9, *[16] * 9)
    append_and_check_peaks(100, *[2] * 20, *[29] * 9)
    rewritten_days = {
        day.name[-2:]
        for day in max((tmp_path / "out" / "serving" / "trend_counter").iterdir()).glob(
            "day=*"
        )
    }
    assert rewritten_days == {"02", "03", "29", "30"}


def test_idle_partition_expires_from_headline_after_one_minute(
    spark, awkward_dir, tmp_path
):
    suite = MonitoringSuite(
        Workspace(spark, tmp_path), load_lexicon(spark, awkward_dir)
    )
    suite.run(stream_table(spark, awkward_dir, "raw_messages"))
    history = records(
        run_duckdb_sql(
            get_reference_sql(discover_jobs()["stream_headline_expiry"])
            + " ORDER BY as_of",
            awkward_dir,
        )
    )
    for expected in history[-3:]:
        assert_same_rows(
            current_headline(suite, expected.pop("as_of").replace(tzinfo=timezone.utc)),
            [expected],
        )
    last_received_at = max(
        row["received_at"] for row in read_table_records(awkward_dir, "raw_messages")
    ).replace(tzinfo=timezone.utc)
    fresh, stale, expired = (
        current_headline(suite, last_received_at + timedelta(seconds=age)).first()
        for age in (59, 60, 400)
    )
    assert (
        fresh.topic
        and stale[:5] == (None, None, 0, 0, 0)
        and stale.window_end
        and not any(expired)
    )


@pytest.mark.parametrize("name", ["stream_source_volume", "stream_dedup_posts"])
def test_job_preserves_session_config(spark, awkward_dir, configure, name):
    configure("spark.sql.shuffle.partitions", 3)
    original_conf = spark.conf.getAll
    discover_jobs()[name](spark, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_wall_clock_latency_covers_every_parseable_message(
    spark, awkward_dir, empty_dir
):
    (metrics,) = stream_wall_clock_latency(
        spark, awkward_dir, deliveries=2, pause_seconds=0.2
    ).collect()
    assert metrics.messages == len(
        run_duckdb_sql(detector_sql.STREAM_HATE_DETECTOR_SQL, awkward_dir)
    )
    assert (
        0
        < metrics.mean_latency_ms
        <= metrics.max_latency_ms
        <= 1000 * metrics.seconds + 1
    )
    assert metrics.meets_p95_target == (metrics.p95_latency_ms < 2000)
    assert stream_wall_clock_latency(spark, empty_dir).first().messages == 0
