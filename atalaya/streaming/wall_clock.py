"""Wall-clock latency and throughput benchmark for the running detector."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import element_at, input_file_name, split

from atalaya.filesystem import ManagedDirectory
from atalaya.functions.expressions import typed_literal
from atalaya.operators.matching import Lexicon
from atalaya.operators.ordering import estimate_block_bounds, find_block_index
from atalaya.schemas import MESSAGE
from atalaya.sources.tables import load_lexicon, read_table
from atalaya.streaming.detector import HateDetector
from atalaya.streaming.job import Workspace

MEAN_TARGET_MS = 500
P95_TARGET_MS = 2000


class _TimedDetector(HateDetector):
    """Records when each micro-batch became visible in the classified topic."""

    def __init__(self, workspace: Workspace, lexicon: Lexicon):
        super().__init__(workspace, lexicon)
        self.published_at: dict[str, float] = {}

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        super().publish(messages, batch_id)
        self.published_at[self.batch_name(batch_id)] = time.monotonic()


def _lookup_time(times: dict[str, float], key: Column) -> Column:
    return typed_literal(times, "map<string, double>")[key]


def stream_wall_clock_latency(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 40,
    pause_seconds: float = 0.19,
) -> DataFrame:
    """Replay all raw messages through a running detector and return one row of metrics and latency target checks.

    Messages are delivered in log order, in evenly sized chunks and on a fixed schedule with no
    backpressure. Latency is measured from a message's delivery until its classification is readable
    from the classified topic, so it includes time spent queueing behind earlier batches.
    """
    workspace = Workspace(spark, interval="0 seconds")
    messages = read_table(spark, data_dir, "raw_messages")
    delivery_index = find_block_index(
        "message_id", estimate_block_bounds(messages, "message_id", deliveries)
    )
    input_log = workspace.log("inbox", MESSAGE)
    detector = _TimedDetector(workspace, load_lexicon(spark, data_dir))
    delivered_at: dict[str, float] = {}
    with ManagedDirectory.inside(workspace.folder) as staging_dir:
        messages.withColumn("delivery", delivery_index).write.partitionBy(
            "delivery"
        ).parquet(str(staging_dir))
        with detector.running(input_log.stream()) as query:
            query.processAllAvailable()
            for index in sorted(
                int(name.removeprefix("delivery=")) for name in staging_dir.names()
            ):
                if delivered_at:
                    time.sleep(pause_seconds)
                delivered_at[str(index)] = time.monotonic()
                (staging_dir / f"delivery={index}").move_to(
                    input_log.folder / f"delivery-{index}"
                )
            query.processAllAvailable()

    timings = detector.archive.read().select(
        _lookup_time(delivered_at, delivery_index.cast("string")).alias("delivered"),
        _lookup_time(
            detector.published_at, element_at(split(input_file_name(), "/"), -2)
        ).alias("published"),
    )
    metrics = timings.selectExpr(
        "*", "1000 * (published - delivered) AS latency_ms"
    ).selectExpr(
        "count(*) AS messages",
        f"{len(detector.published_at)} AS micro_batches",
        "max(published) - min(delivered) AS seconds",
        "avg(latency_ms) AS mean_latency_ms",
        "percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms) AS p95_latency_ms",
        "max(latency_ms) AS max_latency_ms",
    )
    return metrics.selectExpr(
        "*",
        "try_divide(messages, seconds) AS messages_per_second",
        f"mean_latency_ms < {MEAN_TARGET_MS} AS meets_mean_target",
        f"p95_latency_ms < {P95_TARGET_MS} AS meets_p95_target",
    )
