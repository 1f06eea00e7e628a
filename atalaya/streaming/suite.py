"""Run the five streaming jobs as a single application."""

from contextlib import ExitStack
from functools import reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from atalaya.operators.matching import Lexicon
from atalaya.sources.classified import decode_log
from atalaya.sources.tables import load_lexicon, stream_table
from atalaya.sources.topics import CLASSIFIED
from atalaya.streaming.detector import HateDetector
from atalaya.streaming.job import StreamJob, Workspace
from atalaya.streaming.latency import LatencyMonitor
from atalaya.streaming.subjects import TopicClassifier
from atalaya.streaming.trends import BurstAlerts, TrendCounter


class MonitoringSuite:
    """Orchestrates three jobs that consume the raw topics and two windowed jobs that consume the detector's output."""

    def __init__(
        self, workspace: Workspace, lexicon: Lexicon, wall_clock: bool = False
    ):
        self.workspace = workspace
        self.detector = HateDetector(workspace, lexicon, wall_clock=wall_clock)
        self.latency = LatencyMonitor(workspace)
        self.subjects = TopicClassifier(workspace, lexicon)
        self.trends = TrendCounter(workspace)
        self.bursts = BurstAlerts(workspace)

    def run(
        self,
        raw_messages: DataFrame,
        stop_event: Event | None = None,
        starting_offsets: str = "earliest",
    ) -> None:
        """Run all five jobs and stop them all on exit, even if one fails.

        If the workspace has a trigger interval, the jobs run until ``stop_event`` is set. Otherwise they
        process all available input, and the windowed jobs start after the detector finishes.
        ``starting_offsets`` sets where the windowed jobs begin reading the classified topic on their first run.
        """
        classified = decode_log(
            self.workspace.follow(CLASSIFIED, start=starting_offsets)
        )
        with ExitStack() as stack:

            def start_jobs(stream: DataFrame, *jobs: StreamJob) -> list[StreamingQuery]:
                return [stack.enter_context(job.running(stream)) for job in jobs]

            queries = start_jobs(
                raw_messages, self.detector, self.latency, self.subjects
            )
            if not self.workspace.interval:
                queries[0].awaitTermination()
            queries += start_jobs(classified, self.trends, self.bursts)
            while queries and not (stop_event and stop_event.is_set()):
                # awaitTermination re-raises the exception of a failed query.
                queries = [query for query in queries if not query.awaitTermination(1)]

    def output_totals(self) -> DataFrame:
        """Return one row per output, with its row count (``records``) and a reconciliation total (``measure``)."""
        outputs = {
            "classified": (self.detector.archive.read(), "int(is_hate_speech)"),
            "trend_windows": (self.trends.windows.read(), "total"),
            "burst_alerts": (self.bursts.alerts.read(), "total_toxic"),
            "sla_alerts": (self.latency.alerts(), "bigint(latency_ms)"),
            "topic_events": (self.subjects.events(), "size(topics)"),
        }
        totals = (
            df.selectExpr(
                f"'{name}' AS output_name",
                "count(*) AS records",
                f"coalesce(sum({measure}), 0) AS measure",
            )
            for name, (df, measure) in outputs.items()
        )
        return reduce(DataFrame.unionByName, totals)


def run_streaming_jobs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the five streaming jobs over the raw topics and return the totals for each job's output."""
    suite = MonitoringSuite(Workspace(spark, out_dir), load_lexicon(spark, data_dir))
    suite.run(stream_table(spark, data_dir, "raw_messages"))
    return suite.output_totals()
