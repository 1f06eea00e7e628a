"""Tests that each job with DuckDB reference SQL matches it on sample, edge-case and empty tables."""

from functools import partial

import pytest

from atalaya.cli import discover_jobs
from atalaya.concurrency import run_concurrently
from atalaya.operators.joins import BROADCAST_BYTES
from tests.support import assert_matches_sql, get_reference_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


def check(spark, name, data_dir):
    try:
        assert_matches_sql(
            JOBS[name](spark, data_dir), get_reference_sql(JOBS[name]), data_dir
        )
    except Exception as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def test_most_jobs_have_reference_sql():
    assert len(JOBS) >= 67


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    run_concurrently(
        spark,
        *(
            partial(check, spark, name, folder)
            for folder in (sample_dir, awkward_dir, empty_dir)
        ),
    )


@pytest.mark.parametrize(
    "name", ["author_risk_report", "stream_latency_monitor", "rolling_latency"]
)
def test_job_matches_sql_when_input_exceeds_list_limits(spark, name, large_dir):
    check(spark, name, large_dir)


@pytest.mark.parametrize(
    "name",
    [
        "author_profiles",
        "review_queue",
        "build_corpus",
        "keyword_graph_rank",
        "keyword_graph_components",
        "stream_tfidf_keywords",
        "sla_running_counts",
    ],
)
def test_job_matches_sql_with_broadcast_disabled(spark, name, awkward_dir, configure):
    configure(BROADCAST_BYTES, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    check(spark, name, awkward_dir)
