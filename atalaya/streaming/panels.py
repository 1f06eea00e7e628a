"""The dashboard's live panels. They read only the small serving tables, so they are cheap to poll."""

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from atalaya.functions.numbers import percent
from atalaya.functions.records import to_json_line
from atalaya.operators import boards
from atalaya.operators.timeline import (
    DEFAULT_LOOK_BACK,
    compute_rate_series,
    rate_trends,
)
from atalaya.operators.windows import RATE_SERIES
from atalaya.sources.tables import load_lexicon, stream_table
from atalaya.streaming.counters import FEED_DISPLAY_LIMIT
from atalaya.streaming.headline import current_headline
from atalaya.streaming.job import Workspace
from atalaya.streaming.suite import MonitoringSuite


class LivePanels:
    """Dashboard views over a monitoring suite's workspace. The suite may be running in another application.

    ``now`` is the reference time for staleness checks and defaults to the current time on each call.
    """

    NAMES = (
        "metrics",
        "live_feed",
        "topics",
        "sources",
        "alerts",
        "timeline",
        "timeline_trend",
    )

    def __init__(self, suite: MonitoringSuite, now: datetime | None = None):
        self.suite = suite
        self.now = now

    def _counters(self, *scopes: str) -> DataFrame:
        return self.suite.detector.counters.read().filter(col("scope").isin(*scopes))

    def _per_second(self) -> DataFrame:
        return self._counters("second").selectExpr(
            "bucket_start AS second_start", *RATE_SERIES
        )

    def metrics(self) -> DataFrame:
        """Return one row with totals and rates, plus the latest latency, trend window and peak unless stale."""
        totals = self._counters("all").selectExpr(
            "coalesce(sum(total), 0) AS total_processed",
            "coalesce(sum(hate), 0) AS hate_count",
            "coalesce(sum(terruco), 0) AS terruco_count",
            "coalesce(sum(discrim), 0) AS discrimination_count",
        )
        headline = current_headline(self.suite, self.now or datetime.now(timezone.utc))
        return totals.withColumns(
            {
                "hate_rate": percent("hate_count", "total_processed"),
                "terruco_rate": percent("terruco_count", "total_processed"),
                "headline": headline.select(struct("*")).scalar(),
            }
        ).selectExpr("* EXCEPT (headline)", "inline(array(headline))")

    def live_feed(self) -> DataFrame:
        """Return the latest 20 toxic posts."""
        return self.suite.detector.feed.read().filter(
            col("recency") <= FEED_DISPLAY_LIMIT
        )

    def topics(self) -> DataFrame:
        """Return the post count for each subject on the topic board."""
        return boards.topic_board(self.suite.subjects.counts.read())

    def sources(self) -> DataFrame:
        """Return post counts per platform and per origin dataset."""
        return self._counters("source", "origin").selectExpr(
            "scope AS dimension", "name", "total AS posts"
        )

    def alerts(self) -> DataFrame:
        """Return the latest 10 alerts of each type."""
        return boards.build_alert_board(
            self.suite.bursts.newest.read(), self.suite.latency.newest.read()
        )

    def timeline(self, look_back: int = DEFAULT_LOOK_BACK) -> DataFrame:
        """Return the detection rate time series for the last ``look_back`` seconds (clamped to 10-300)."""
        return compute_rate_series(self._per_second(), [look_back])

    def timeline_trend(self, look_back: int = DEFAULT_LOOK_BACK) -> DataFrame:
        """Return the trend direction of each series in :meth:`timeline`."""
        return rate_trends(self._per_second(), [look_back])


def live_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the five streaming jobs, then return each ``entry`` of each live ``panel`` as JSON.

    Staleness is evaluated as of the last message's arrival time.
    """
    suite = MonitoringSuite(Workspace(spark, out_dir), load_lexicon(spark, data_dir))
    suite.run(stream_table(spark, data_dir, "raw_messages"))
    last_arrival_us = (
        suite.latency.table.read()
        .selectExpr("unix_micros(max(updated.received_at))")
        .first()[0]
    )
    panels = LivePanels(
        suite,
        datetime.fromtimestamp(0, timezone.utc)
        + timedelta(microseconds=last_arrival_us or 0),
    )
    entries = (
        getattr(panels, name)().select(
            lit(name).alias("panel"), to_json_line("*").alias("entry")
        )
        for name in LivePanels.NAMES
    )
    return reduce(DataFrame.unionByName, entries)
