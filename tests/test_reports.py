"""Tests for the JSON reports and status file written by the batch run."""

import json
from dataclasses import replace
from threading import Event

import pytest

from atalaya.filesystem import Location
from atalaya.plans import batch, reports, reports_sql
from atalaya.plans.batch import (
    STATUS_FILE,
    read_job_outcomes,
    run_batch_reports,
    summarize_reports,
    write_reports,
)
from atalaya.plans.history_sql import ARCHIVED_POSTS_SQL, LOAD_CLASSIFIED_LOG_SQL
from atalaya.sources.classified import load_history
from atalaya.sources.ledger import CommitLog
from atalaya.sources.tables import load_lexicon
from tests.support import records, run_duckdb_sql

REPORT_SQL = {
    "historical_hate_report.json": reports_sql.HISTORICAL_REPORT_SQL,
    "tfidf_keywords.json": reports_sql.KEYWORD_REPORT_SQL,
    "cooccurrence_graph.json": reports_sql.COOCCURRENCE_REPORT_SQL,
    "sentiment_by_party.json": reports_sql.PARTY_SENTIMENT_REPORT_SQL,
    "user_profiles.json": reports_sql.AUTHOR_RISK_REPORT_SQL,
}


def documents(folder):
    return [json.loads((folder / name).read_text("utf-8")) for name in REPORT_SQL]


@pytest.fixture(scope="module")
def written(spark, sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("reports")
    run_batch_reports(spark, sample_dir, folder)
    return folder


def test_batch_run_writes_all_reports_and_records_status(spark, data_dir, tmp_path):
    outcomes = run_batch_reports(spark, data_dir, tmp_path).collect()
    post_count = len(run_duckdb_sql(LOAD_CLASSIFIED_LOG_SQL, data_dir))
    assert [outcome.report for outcome in outcomes] == [
        "historical",
        "tfidf",
        "graph",
        "sentiment",
        "users",
    ]
    assert [outcome[1:6] for outcome in outcomes] == [
        (order, name, True, post_count, len(run_duckdb_sql(sql, data_dir)))
        for order, (name, sql) in enumerate(REPORT_SQL.items(), 1)
    ]
    assert (
        all(outcome.seconds >= 0 for outcome in outcomes)
        and len(documents(tmp_path)) == 5
    )
    status = json.loads((tmp_path / STATUS_FILE).read_text())
    assert (
        not status["running"]
        and status["last_run_started"] <= status["last_run_finished"]
    )


def test_reports_have_expected_values_and_sort_order(written, sample_dir):
    historical, keywords, graph, sentiment, users = documents(written)
    sql_results = [
        records(run_duckdb_sql(sql, sample_dir)) for sql in REPORT_SQL.values()
    ]

    for section, key in (
        ("by_source", "source"),
        ("daily_trend", "date"),
        ("hourly_distribution", "hour"),
    ):
        buckets = [
            entry[key] for entry in historical[section] if entry[key] is not None
        ]
        assert buckets == sorted(buckets)
        assert (
            sum(entry["total"] for entry in historical[section])
            == historical["total_records"]
        )

    ranked = sorted(sql_results[1], key=lambda row: row["word_rank"])
    assert keywords["top_hate_keywords"] == [
        {"word": row["word"], "count": row["occurrences"]} for row in ranked
    ]
    assert 0 < len(keywords["tfidf_weights"]) <= keywords["tfidf_num_features"] == 2000

    counts = [edge["count"] for edge in graph["edges"]]
    assert counts == sorted(counts, reverse=True) and sum(
        node["degree"] for node in graph["nodes"]
    ) == 2 * sum(counts)

    assert sentiment["parties"] == sorted(
        sql_results[3], key=lambda row: (-row["avg_toxicity"], row["party"])
    )
    assert [user["author"] for user in users["high_risk_users"]] == [
        row["author"] for row in sql_results[4]
    ]


def test_batch_run_overwrites_existing_reports_and_is_deterministic(
    spark, written, sample_dir, tmp_path
):
    for name in REPORT_SQL:
        (tmp_path / name).write_text("{}")
    run_batch_reports(spark, sample_dir, tmp_path)
    assert documents(tmp_path) == documents(written)


def test_files_mode_builds_reports_from_archive(spark, awkward_dir, tmp_path):
    assert all(
        outcome.ok
        for outcome in run_batch_reports(
            spark, awkward_dir, tmp_path, mode="files"
        ).collect()
    )
    historical = documents(tmp_path)[0]
    assert historical["data_source"] == "files"
    assert historical["total_records"] == len(
        run_duckdb_sql(ARCHIVED_POSTS_SQL, awkward_dir)
    )


def test_report_failure_does_not_stop_other_reports(spark, awkward_dir, tmp_path):
    running_flags = []

    def fail(posts_df):
        running_flags.append(
            json.loads((tmp_path / STATUS_FILE).read_text())["running"]
        )
        raise RuntimeError("made up for the test")

    folder = Location(spark, tmp_path)
    jobs = [replace(reports.HISTORICAL, compute=fail), reports.PARTY_SENTIMENT]
    write_reports(
        load_history(spark, awkward_dir), load_lexicon(spark, awkward_dir), folder, jobs
    )
    assert running_flags == [True]
    assert read_job_outcomes(folder).select("report", "ok").collect() == [
        ("historical", False),
        ("sentiment", True),
    ]


def test_prepare_failure_is_isolated_and_concurrent_run_is_rejected(
    spark, awkward_dir, tmp_path
):
    folder = Location(spark, tmp_path)
    inputs = (load_history(spark, awkward_dir), load_lexicon(spark, awkward_dir))
    nested_run_job = replace(
        reports.COOCCURRENCE, prepare=lambda *_: write_reports(*inputs, folder)
    )
    write_reports(
        *inputs,
        folder,
        [nested_run_job if job.name == "graph" else job for job in reports.ALL_REPORTS]
    )
    status = json.loads((tmp_path / STATUS_FILE).read_text())
    assert [job["ok"] for job in status["jobs"]] == [True, True, False, True, True]
    assert "another run" in status["jobs"][2]["error"] and (
        status["input_mode"],
        status["interval_s"],
    ) == ("auto", 600)
    panel = {
        row.report: row[1:] for row in batch.run_panel(folder).drop("amount").collect()
    }
    assert panel.pop("graph") == (None, 4, False, False) and set(panel.values()) == {
        ("log", 4, False, True)
    }


def test_periodic_runs_recover_from_failure_and_expired_lease(
    spark, empty_dir, tmp_path
):
    folder = Location(spark, tmp_path)
    stop_event = Event()
    calls = []
    CommitLog(folder / "_runs").append(lambda _: {"run": "dead", "until": 1})

    def load_inputs():
        calls.append(None)
        if len(calls) == 1:
            raise OSError("outage made up for the test")
        stop_event.set()
        return load_history(spark, empty_dir), load_lexicon(spark, empty_dir)

    batch.write_reports_periodically(
        load_inputs, folder, stop_event, interval_seconds=0.1
    )
    assert [outcome.ok for outcome in read_job_outcomes(folder).collect()] == [True] * 5


def test_summary_skips_missing_and_corrupt_reports(spark, written, tmp_path):
    folder = Location(spark, tmp_path)
    assert summarize_reports(folder).collect() == []
    historical, keywords, graph, sentiment, _ = REPORT_SQL
    (tmp_path / historical).write_text(
        (written / historical).read_text("utf-8")[:-20], "utf-8"
    )
    (tmp_path / keywords).write_bytes(b"\xff\x00")
    (folder / graph).write_text('{"nodes": []}')
    (tmp_path / graph).write_text("damaged, so that its checksum fails")
    (tmp_path / sentiment).write_text(json.dumps(documents(written)[3], indent=2))
    assert {row.report for row in summarize_reports(folder).collect()} == {"sentiment"}
