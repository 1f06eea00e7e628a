"""Persisted aggregates of the classified log, updated incrementally by periodic runs.

A run may supply any range of the log. Ranges may repeat, overlap or arrive out of order, because
posts are deduplicated by id. Existing ids are read only from the hash buckets that the input maps
to, and only the rows affected by new posts are re-aggregated and upserted.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, expr

from atalaya.filesystem import Location
from atalaya.functions.numbers import EXACT_SUM_TYPE, exact_count, exact_sum, safe_mean
from atalaya.functions.times import utc_date
from atalaya.operators.authors import (
    PROFILE_FIELDS,
    aggregate_author_stats,
    with_risk_score,
)
from atalaya.operators.joins import broadcast_if_small
from atalaya.operators.windows import with_valid_timestamp
from atalaya.schemas import CLASSIFIED_POST
from atalaya.sources.arrivals import InputFile, read_new_rows
from atalaya.sources.classified import deduplicate_posts
from atalaya.sources.id_index import IdIndex
from atalaya.sources.stores import BatchLog, StoredTable

_COUNTED_FIELDS = {
    "post_id": "string",
    "record_id": "bigint",
    "author": "string",
    "source": "string",
    "processed_at": "string",
    "is_hate_speech": "boolean",
    "is_terruco": "boolean",
    "toxicity_score": "double",
}


class IncrementalTable(ABC):
    """A table of mergeable aggregates per ``key``, in which every post is counted exactly once.

    New posts are first logged as a numbered batch. The table then applies that batch and commits its
    number atomically. Merges are therefore idempotent, and a failed merge leaves the table unchanged
    until the next merge completes it. Each post is counted using its first record in the first input
    batch that contains it.
    """

    key: str
    schema: str

    def __init__(self, base_dir: Location):
        self.table = StoredTable(base_dir / "table", self.schema, [self.key])
        log_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _COUNTED_FIELDS.items()
        )
        self.counted = BatchLog(base_dir / "counted_posts", log_schema)
        self.index = IdIndex(self.counted, "post_id", base_dir / "counted_ids")

    @abstractmethod
    def tally(self, posts: DataFrame) -> DataFrame:
        """Compute partial aggregates for the given posts, one row per key."""

    @abstractmethod
    def combined(self) -> list[Column]:
        """Return the expressions that merge a key's partial aggregates."""

    @abstractmethod
    def finish(self, aggregates: DataFrame) -> DataFrame:
        """Add the columns derived from the merged aggregates."""

    def merge(self, records: DataFrame, sources: Sequence[InputFile] = ()) -> None:
        """Merge previously unseen posts from ``records`` into the aggregates."""
        posts = deduplicate_posts(records.select(*_COUNTED_FIELDS))
        if batch_count := len(self.counted.batch_names()):
            posts = posts.join(self.index.known(records), "post_id", "left_anti")
        self.counted.append(posts, f"{batch_count + 1:010d}", sources)
        self._take_in_counted()
        self.index.extend()

    def merge_new_files(self, data_dir: str) -> None:
        """Read and merge only the files added to the classified log since the last call."""
        log_path = Location(
            self.counted.folder.spark, f"{data_dir}/classified_posts.parquet"
        )
        new_files, records = read_new_rows(
            log_path, CLASSIFIED_POST, self.counted.sources()
        )
        if new_files:
            self.merge(records, new_files)
        else:
            self._take_in_counted()

    def _take_in_counted(self) -> None:
        batches = self.counted.batch_names()
        position = self.table.position() or 0
        if position == len(batches):
            return
        partials = self.tally(self.counted.read(batches[position:]))
        if position:
            existing_rows = self.table.read(
                broadcast_if_small(partials.select(self.key))
            )
            partials = partials.unionByName(existing_rows, allowMissingColumns=True)
        self.table.upsert(
            self.finish(partials.groupBy(self.key).agg(*self.combined())),
            position=len(batches),
        )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


class AuthorProfileTable(IncrementalTable):
    """The risk profile of every author."""

    key = "author"
    schema = f"""
        author string, total_posts bigint, hate_posts bigint, terruco_posts bigint, toxicity_sum {EXACT_SUM_TYPE},
        scored_posts bigint, max_toxicity double, first_seen timestamp, last_seen timestamp,
        platforms array<string>, platforms_used bigint, avg_toxicity double, risk_score double"""

    def tally(self, posts: DataFrame) -> DataFrame:
        return aggregate_author_stats(posts, collect_set("source").alias("platforms"))

    def combined(self) -> list[Column]:
        return [
            *_sums(
                "total_posts",
                "hate_posts",
                "terruco_posts",
                "toxicity_sum",
                "scored_posts",
            ),
            F.max("max_toxicity").alias("max_toxicity"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            expr("array_distinct(flatten(collect_list(platforms))) AS platforms"),
        ]

    def finish(self, aggregates: DataFrame) -> DataFrame:
        return with_risk_score(
            aggregates.selectExpr("*", "bigint(size(platforms)) AS platforms_used")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*PROFILE_FIELDS)


class DailyTrendTable(IncrementalTable):
    """Post count, hate count and mean toxicity per UTC day. Late-arriving posts update the day they belong to."""

    key = "report_date"
    schema = f"""
        report_date date, total bigint, hate_count bigint, toxicity_sum {EXACT_SUM_TYPE}, scored_posts bigint,
        avg_toxicity double"""

    def tally(self, posts: DataFrame) -> DataFrame:
        by_day = with_valid_timestamp(posts).groupBy(
            utc_date("processed_at").alias("report_date")
        )
        return by_day.agg(
            count("*").alias("total"),
            count_if("is_hate_speech").alias("hate_count"),
            exact_sum("toxicity_score").alias("toxicity_sum"),
            exact_count("toxicity_score").alias("scored_posts"),
        )

    def combined(self) -> list[Column]:
        return _sums("total", "hate_count", "toxicity_sum", "scored_posts")

    def finish(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.withColumn(
            "avg_toxicity", safe_mean("toxicity_sum", "scored_posts")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "report_date", "total", "hate_count", "avg_toxicity"
        )


def refresh_author_profiles(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Merge records added to the classified log since the last run into the stored author profiles."""
    profiles = AuthorProfileTable(Location(spark, out_dir) / "author_profiles")
    profiles.merge_new_files(data_dir)
    return profiles.read()


def refresh_daily_trend(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge records added to the classified log since the last run into the stored daily trend."""
    trend = DailyTrendTable(Location(spark, out_dir) / "daily_trend")
    trend.merge_new_files(data_dir)
    return trend.read()
