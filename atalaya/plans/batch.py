"""Periodic batch run that builds all five reports in one pass over the history and summarizes them."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial, reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from atalaya.concurrency import repeating, run_concurrently
from atalaya.filesystem import Location, materialize, resolve_output_dir
from atalaya.functions.numbers import round_score
from atalaya.functions.records import parse_json_object
from atalaya.operators.layout import with_pushdown_barrier
from atalaya.operators.matching import Lexicon
from atalaya.plans import reports
from atalaya.plans.reports import ALL_REPORTS, Report
from atalaya.sources.classified import History, load_history
from atalaya.sources.ledger import CommitLog
from atalaya.sources.tables import empty_table, load_lexicon

logger = logging.getLogger(__name__)

STATUS_FILE = "batch_status.json"
INTERVAL_SECONDS = 600
# A run that has not renewed its lease for this long is presumed dead and no longer blocks the next one.
LEASE_SECONDS = 900
JOB_OUTCOME = """
    report string, run_order int, report_file string, ok boolean, input_posts bigint, result_rows bigint,
    seconds double"""

# Number of entries from each ranked list shown in the dashboard's batch panel.
PANEL_KEYWORDS = 18
PANEL_EDGES = 8
PANEL_AUTHORS = 10


class RunInProgress(RuntimeError):
    """Raised when another run is writing reports to the same folder."""


@contextmanager
def _acquire_run_lease(folder: Location) -> Iterator[None]:
    """Acquire the folder's lease and renew it until exit. Raise :class:`RunInProgress` if it is already held."""
    lease_log = CommitLog(folder / "_runs")
    run_id = uuid.uuid4().hex

    def update_lease(ttl_seconds: float) -> None:
        def build_next_lease(current_lease: dict) -> dict:
            if (
                current_lease.get("run", run_id) != run_id
                and current_lease["until"] > time.time()
            ):
                raise RunInProgress(
                    f"the reports in {folder} are being written by another run"
                )
            return {
                "run": run_id,
                "until": time.time() + ttl_seconds if ttl_seconds else 0,
            }

        lease_log.append(build_next_lease)

    update_lease(LEASE_SECONDS)
    try:
        with repeating(
            folder.spark, partial(update_lease, LEASE_SECONDS), LEASE_SECONDS / 3
        ):
            yield
    finally:
        update_lease(0)


def write_reports(
    history: History,
    lexicon: Lexicon,
    folder: Location,
    jobs: Sequence[Report] = ALL_REPORTS,
    interval_seconds: float = INTERVAL_SECONDS,
    carried: Sequence[str] = (),
) -> DataFrame | None:
    """Write the reports and update the folder's status file.

    A failed report keeps its previous file and does not affect the others. If another run is in
    progress in the folder, this raises :class:`RunInProgress` without making any changes.

    Returns the materialized posts shared by the reports, including the extra ``carried`` columns, so
    callers can compute more metrics without rescanning the history. Returns None if the shared pass failed.
    """
    with _acquire_run_lease(folder):
        start_time = datetime.now(timezone.utc)
        status = {
            "running": True,
            "input_mode": history.mode or history.provenance,
            "source_mode": history.provenance,
            "interval_s": interval_seconds,
            "last_run_started": start_time.isoformat(),
            "jobs": [],
        }
        (folder / STATUS_FILE).write_text(json.dumps(status))
        try:
            status["jobs"], posts = _run_report_jobs(
                history, lexicon, folder, jobs, carried
            )
        finally:
            end_time = datetime.now(timezone.utc)
            duration = (end_time - start_time).total_seconds()
            status |= {
                "running": False,
                "last_run_finished": end_time.isoformat(),
                "duration_s": duration,
            }
            (folder / STATUS_FILE).write_text(json.dumps(status))
    return posts


def _run_report_jobs(
    history: History,
    lexicon: Lexicon,
    folder: Location,
    jobs: Sequence[Report],
    carried: Sequence[str],
) -> tuple[list[dict], DataFrame | None]:
    """Run the reports concurrently, sharing one pass for text matching, deduplication and counting.

    If the shared pass fails, each report falls back to preparing its own input.
    """
    start_time = time.monotonic()
    try:
        shared_df = materialize(
            reports.prepare_posts(history, lexicon, *jobs, carried=carried)
        )
        shared_count = shared_df.count()
    except Exception:
        logger.exception(
            "The shared pass failed, so each report prepares its own posts"
        )
        shared_df = None

    def run_report(run_order: int, report: Report) -> dict:
        outcome = {
            "report": report.name,
            "run_order": run_order,
            "report_file": report.file_name,
        }
        try:
            posts = (
                materialize(reports.prepare_posts(history, lexicon, report))
                if shared_df is None
                else shared_df
            )
            outcome["input_posts"] = (
                posts.count() if shared_df is None else shared_count
            )
            outcome |= {
                "ok": True,
                "result_rows": report.write(posts, history.provenance, folder).count(),
            }
        except Exception as error:
            logger.exception("Report %s failed", report.name)
            outcome |= {"ok": False, "result_rows": None, "error": str(error)}
        return outcome | {"seconds": round(time.monotonic() - start_time, 3)}

    return (
        run_concurrently(
            folder.spark, *(partial(run_report, *args) for args in enumerate(jobs, 1))
        ),
        shared_df,
    )


def write_reports_periodically(
    load_inputs: Callable[[], tuple[History, Lexicon]],
    folder: Location,
    stop_event: Event,
    interval_seconds: float = INTERVAL_SECONDS,
) -> None:
    """Reload the inputs and write the reports immediately, then once per interval until ``stop_event`` is set.

    Failures are logged and do not stop the loop.
    """
    while not stop_event.is_set():
        start_time = time.monotonic()
        try:
            write_reports(*load_inputs(), folder, interval_seconds=interval_seconds)
        except RunInProgress as error:
            logger.warning("This run is left out: %s", error)
        except Exception:
            logger.exception("This run failed")
        stop_event.wait(max(0.0, start_time + interval_seconds - time.monotonic()))


def read_job_outcomes(folder: Location) -> DataFrame:
    """Read the folder's status file and return one row per report in the last run."""
    status = folder.spark.read.schema(f"jobs array<struct<{JOB_OUTCOME}>>").json(
        str(folder / STATUS_FILE)
    )
    return status.selectExpr("inline(jobs)")


def run_batch_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "log"
) -> DataFrame:
    """Write all five reports and return the outcome of each. ``mode`` is 'log', 'files' or 'auto'."""
    folder = resolve_output_dir(spark, out_dir)
    write_reports(
        load_history(spark, data_dir, mode), load_lexicon(spark, data_dir), folder
    )
    return read_job_outcomes(folder)


def read_report(folder: Location, report: Report, schema: str) -> DataFrame:
    """Read a report's JSON document as one row. Return no rows if the file is missing or unreadable."""
    return _read_document(folder / report.file_name, schema)


def _read_document(path: Location, schema: str) -> DataFrame:
    if not path.is_file():
        return empty_table(path.spark, schema)
    text = path.spark.read.options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True
    ).text(str(path), wholetext=True)
    parsed = with_pushdown_barrier(text, "document", parse_json_object("value", schema))
    return parsed.filter("document IS NOT NULL").select("document.*")


def run_panel(folder: Location) -> DataFrame:
    """Return one status row per batch report, using only the report files and the status file.

    ``provenance`` and the headline metric ``amount`` are null unless the stored report is readable, and
    ``reports_ran`` counts the readable reports. ``ok`` is the report's outcome in the latest run; it is
    null while that run is still ``running`` or if there has been no run.
    """
    metrics = {
        reports.HISTORICAL: ("total_records bigint", "total_records"),
        reports.KEYWORDS: ("hate_docs bigint", "hate_docs"),
        reports.COOCCURRENCE: (
            "edges array<struct<count bigint>>",
            "bigint(array_size(edges))",
        ),
        reports.PARTY_SENTIMENT: ("total_mentions bigint", "total_mentions"),
        reports.AUTHOR_RISK: ("total_users_analyzed bigint", "total_users_analyzed"),
    }
    status = _read_document(
        folder / STATUS_FILE,
        "running boolean, jobs array<struct<report string, ok boolean>>",
    )
    dfs = [
        folder.spark.range(1).select(
            explode(lit([report.name for report in metrics])).alias("report")
        ),
        status.selectExpr("inline(jobs)"),
        *(
            read_report(folder, report, f"data_source string, {field_ddl}").selectExpr(
                f"'{report.name}' AS report",
                "data_source AS provenance",
                f"zeroifnull({amount_expr}) AS amount",
            )
            for report, (field_ddl, amount_expr) in metrics.items()
        ),
    ]
    by_report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    ).groupBy("report")
    return by_report.agg(
        *(F.max(name).alias(name) for name in ("provenance", "amount", "ok"))
    ).select(
        "report",
        "provenance",
        "amount",
        count("amount").over(Window.partitionBy()).cast("int").alias("reports_ran"),
        status.selectExpr("coalesce(max(running), false)").scalar().alias("running"),
        "ok",
    )


def _scalar_metric_expr(metric: str, amount_expr: str) -> str:
    return f"array(struct('{metric}' AS metric, '' AS item, double(coalesce({amount_expr}, 0)) AS amount))"


def _list_metric_expr(
    metric: str, array_expr: str, item_field: str, amount_field: str
) -> str:
    struct_expr = f"struct('{metric}' AS metric, entry.{item_field} AS item, double(entry.{amount_field}) AS amount)"
    return f"coalesce(transform({array_expr}, entry -> {struct_expr}), array())"


def _build_metric_rows(
    document: DataFrame, report: Report, *metric_exprs: str
) -> DataFrame:
    return document.selectExpr(
        f"'{report.name}' AS report", f"inline(concat({', '.join(metric_exprs)}))"
    )


def summarize_reports(folder: Location) -> DataFrame:
    """Return the headline metrics of the reports in a folder, one per row. Missing reports produce no rows."""
    historical = read_report(
        folder,
        reports.HISTORICAL,
        """total_records bigint, hate_speech_total bigint, terruco_total bigint, avg_toxicity_global double,
           by_source array<struct<source string, total bigint>>""",
    )
    keywords = read_report(
        folder,
        reports.KEYWORDS,
        "hate_docs bigint, top_hate_keywords array<struct<word string, count bigint>>",
    )
    graph = read_report(
        folder,
        reports.COOCCURRENCE,
        "nodes array<struct<id string>>, edges array<struct<word1 string, word2 string, count bigint>>",
    )
    sentiment = read_report(
        folder,
        reports.PARTY_SENTIMENT,
        "total_mentions bigint, parties array<struct<party string, avg_toxicity double>>",
    )
    users = read_report(
        folder,
        reports.AUTHOR_RISK,
        "total_users_analyzed bigint, high_risk_users array<struct<author string, risk_score double>>",
    )
    pairs = expr(
        "transform(edges, edge -> struct(concat(edge.word1, '|', edge.word2) AS pair, edge.count))"
    )
    metric_dfs = (
        _build_metric_rows(
            historical.withColumn("avg_toxicity", round_score("avg_toxicity_global")),
            reports.HISTORICAL,
            _scalar_metric_expr("total_records", "total_records"),
            _scalar_metric_expr("hate_total", "hate_speech_total"),
            _scalar_metric_expr("terruco_total", "terruco_total"),
            _scalar_metric_expr("avg_toxicity", "avg_toxicity"),
            _list_metric_expr("source", "by_source", "source", "total"),
        ),
        _build_metric_rows(
            keywords,
            reports.KEYWORDS,
            _scalar_metric_expr("hate_docs", "hate_docs"),
            _list_metric_expr(
                "keyword",
                f"slice(top_hate_keywords, 1, {PANEL_KEYWORDS})",
                "word",
                "count",
            ),
        ),
        _build_metric_rows(
            graph.withColumn("pairs", pairs),
            reports.COOCCURRENCE,
            _scalar_metric_expr("n_nodes", "array_size(nodes)"),
            _scalar_metric_expr("n_edges", "array_size(edges)"),
            _list_metric_expr(
                "edge", f"slice(pairs, 1, {PANEL_EDGES})", "pair", "count"
            ),
        ),
        _build_metric_rows(
            sentiment,
            reports.PARTY_SENTIMENT,
            _scalar_metric_expr("total_mentions", "total_mentions"),
            _list_metric_expr("party", "parties", "party", "avg_toxicity"),
        ),
        _build_metric_rows(
            users,
            reports.AUTHOR_RISK,
            _scalar_metric_expr("total_users", "total_users_analyzed"),
            _list_metric_expr(
                "author",
                f"slice(high_risk_users, 1, {PANEL_AUTHORS})",
                "author",
                "risk_score",
            ),
        ),
    )
    return reduce(DataFrame.unionByName, metric_dfs)


def batch_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "log"
) -> DataFrame:
    """Write all five reports, then summarize them for the dashboard's batch panel."""
    folder = resolve_output_dir(spark, out_dir)
    write_reports(
        load_history(spark, data_dir, mode), load_lexicon(spark, data_dir), folder
    )
    return summarize_reports(folder)
