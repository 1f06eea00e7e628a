"""Monitor Spanish-language social posts for hate speech and polarisation."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import signal
from collections.abc import Callable, Sequence
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from atalaya import plans, streaming
from atalaya.functions.records import to_json_line
from atalaya.operators.matching import Lexicon
from atalaya.plans import batch
from atalaya.plans.compaction import compact_archive
from atalaya.session import build_session
from atalaya.sources.classified import MODES, History, choose_history, decode_log
from atalaya.sources.tables import load_lexicon, stream_table
from atalaya.sources.topics import CLASSIFIED, RAW_TOPICS, STARTING_OFFSETS, KafkaTopics
from atalaya.streaming.job import Workspace
from atalaya.streaming.panels import LivePanels
from atalaya.streaming.suite import MonitoringSuite

BATCH_PANELS = {
    "batch_status": batch.run_panel,
    "batch_summary": batch.summarize_reports,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions with signature ``(spark, data_dir, ...)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith("_sql"):
                continue
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_member = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_member and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder of the input tables, with lexicon.parquet"
    )
    workspace_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    workspace_parser.add_argument(
        "--out",
        required=True,
        help="workspace: checkpoints, serving tables, archive, reports",
    )
    workspace_parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="keep topics in Kafka instead of in the workspace",
    )

    parser = argparse.ArgumentParser(prog="atalaya", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    run_parser = subparsers.add_parser(
        "run",
        parents=[data_parser],
        help="run one job and print its first rows as JSON",
    )
    run_parser.add_argument("job", help="a name that 'list' shows")
    run_parser.add_argument(
        "--out",
        help="where a job that writes keeps its outputs; streaming jobs resume from it",
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job parameter",
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet instead of printing",
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    run_parser.set_defaults(action=_run)

    monitor_parser = subparsers.add_parser(
        "monitor", parents=[workspace_parser], help="run the five streaming jobs"
    )
    monitor_parser.add_argument(
        "--interval",
        help="keep running with this trigger, e.g. '1 second'; else catch up and end",
    )
    monitor_parser.add_argument(
        "--replay",
        action="store_true",
        help="read the table raw_messages, not the raw topics",
    )
    monitor_parser.add_argument(
        "--start",
        choices=STARTING_OFFSETS,
        default="latest",
        help="where a first start attaches to the topics",
    )
    monitor_parser.set_defaults(action=_monitor)

    reports_parser = subparsers.add_parser(
        "reports",
        parents=[workspace_parser],
        help="write the five reports on what was monitored",
    )
    reports_parser.add_argument(
        "--mode",
        choices=MODES,
        default="auto",
        help="read the classified topic or the archive",
    )
    reports_parser.add_argument(
        "--every",
        type=float,
        nargs="?",
        const=batch.INTERVAL_SECONDS,
        metavar="SECONDS",
        help="keep rerunning them",
    )
    reports_parser.set_defaults(action=_reports)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[workspace_parser],
        help="merge new archive files into the daily history",
    )
    compact_parser.set_defaults(action=_compact)

    panel_parser = subparsers.add_parser(
        "panel", parents=[workspace_parser], help="print a dashboard panel as JSON"
    )
    panel_parser.add_argument("name", choices=[*LivePanels.NAMES, *BATCH_PANELS])
    panel_parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the clock by which figures go stale, with its zone",
    )
    panel_parser.set_defaults(action=_panel)
    return parser


def _print_json_lines(df: DataFrame) -> None:
    for row in df.select(to_json_line("*")).collect():
        print(row[0])


def _create_workspace(
    spark: SparkSession, arguments: argparse.Namespace, interval: str | None = None
) -> Workspace:
    topics = KafkaTopics(spark, arguments.kafka) if arguments.kafka else None
    return Workspace(spark, arguments.out, topics, interval)


def _get_job_settings(arguments: argparse.Namespace) -> dict[str, object]:
    return dict(arguments.set) | ({"out_dir": arguments.out} if arguments.out else {})


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result_df = discover_jobs()[arguments.job](
        spark, arguments.data, **_get_job_settings(arguments)
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        _print_json_lines(result_df.limit(arguments.rows))
    return 0


def _register_stop_event() -> Event:
    stop_event = Event()
    for signal_number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signal_number, lambda *_: stop_event.set())
    return stop_event


def _monitor(spark: SparkSession, arguments: argparse.Namespace) -> int:
    workspace = _create_workspace(spark, arguments, arguments.interval)
    if arguments.replay:
        raw_messages = stream_table(spark, arguments.data, "raw_messages")
    else:
        raw_messages = workspace.follow(*RAW_TOPICS, start=arguments.start)
    is_live = bool(arguments.interval) and not arguments.replay
    suite = MonitoringSuite(
        workspace, load_lexicon(spark, arguments.data), wall_clock=is_live
    )
    suite.run(
        raw_messages,
        _register_stop_event() if arguments.interval else None,
        arguments.start,
    )
    return 0


def _reports(spark: SparkSession, arguments: argparse.Namespace) -> int:
    workspace = _create_workspace(spark, arguments)
    reports_dir = workspace.folder / "reports"

    def load_inputs() -> tuple[History, Lexicon]:
        history = choose_history(
            spark,
            arguments.mode,
            log=lambda: decode_log(workspace.topics.read(CLASSIFIED)),
            files=lambda: compact_archive(spark, workspace.folder).table.read(),
        )
        return history, load_lexicon(spark, arguments.data)

    if arguments.every:
        batch.write_reports_periodically(
            load_inputs, reports_dir, _register_stop_event(), arguments.every
        )
        return 0
    try:
        batch.write_reports(*load_inputs(), reports_dir)
    except batch.RunInProgress as error:
        logging.error("%s", error)
        return 1
    outcomes_df = batch.read_job_outcomes(reports_dir)
    _print_json_lines(outcomes_df)
    return 0 if outcomes_df.filter("NOT ok").isEmpty() else 1


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> int:
    _print_json_lines(
        compact_archive(spark, arguments.out).summary().orderBy("archive_date")
    )
    return 0


def _panel(spark: SparkSession, arguments: argparse.Namespace) -> int:
    workspace = _create_workspace(spark, arguments)
    if arguments.name in BATCH_PANELS:
        _print_json_lines(BATCH_PANELS[arguments.name](workspace.folder / "reports"))
    else:
        suite = MonitoringSuite(workspace, load_lexicon(spark, arguments.data))
        _print_json_lines(getattr(LivePanels(suite, arguments.now), arguments.name)())
    return 0


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return 0
    if arguments.command == "run":
        job = discover_jobs().get(arguments.job) or parser.error(
            f"there is no job {arguments.job!r}; see 'atalaya list'"
        )
        try:
            inspect.signature(job).bind(
                spark, arguments.data, **_get_job_settings(arguments)
            )
        except TypeError as error:
            parser.error(f"{arguments.job}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    return arguments.action(spark or build_session(), arguments)
