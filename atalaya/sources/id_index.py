"""A hash index for checking which IDs exist in an append-only log without a full scan."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from atalaya.filesystem import Location, ManagedDirectory
from atalaya.operators.joins import broadcast_if_small
from atalaya.sources.stores import BatchLog


class _IndexSegment(NamedTuple):
    """An index segment covering log batches ``[start, stop)``. ``buckets`` is the bucket count, a power of two."""

    start: int
    stop: int
    buckets: int

    @property
    def name(self) -> str:
        return f"{self.start:010d}_{self.stop:010d}_{self.buckets}"


class IdIndex:
    """An index of a log's IDs, hash-partitioned into buckets of up to roughly ``bucket_ids`` IDs each.

    Every ``fan_in`` batches are indexed as one segment, and every ``fan_in`` segments of equal length are
    reindexed as a larger one. The segment count grows logarithmically with the log, and a lookup reads one
    bucket per segment for each ID. Batch names must be increasing. Unindexed batches are read from the log.
    """

    def __init__(
        self,
        log: BatchLog,
        column: str,
        folder: Location,
        fan_in: int = 8,
        bucket_ids: int = 100_000,
    ):
        if fan_in < 2 or bucket_ids < 1:
            raise ValueError("fan_in must be at least 2, and bucket_ids at least 1")
        self.log = log
        self.column = column
        self.folder = folder
        self.fan_in = fan_in
        self.bucket_ids = bucket_ids

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.column), lit(num_buckets)).alias("bucket")

    def _stretches(self) -> list[_IndexSegment]:
        """Return the fewest stored segments that cover the indexed prefix of the log."""
        longest = {
            start: _IndexSegment(start, *rest)
            for start, *rest in map(_parse_name_numbers, self.folder.names())
        }
        segments: list[_IndexSegment] = []
        while next_segment := longest.get(segments[-1].stop if segments else 0):
            segments.append(next_segment)
        return segments

    def _due(self, num_batches: int) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, stop)`` batch range of each segment that should exist."""
        start = 0
        while num_batches - start >= self.fan_in:
            length = self.fan_in
            while length * self.fan_in <= num_batches - start:
                length *= self.fan_in
            yield start, start + length
            start += length

    def extend(self) -> None:
        """Build missing segments for completed batch ranges. After a failure, the next call catches up."""
        batches = self.log.batch_names()
        indexed_ranges = {segment[:2] for segment in self._stretches()}
        for start, stop in sorted(set(self._due(len(batches))) - indexed_ranges):
            ids = self.log.read(batches[start:stop]).select(self.column)
            segment = _IndexSegment(
                start, stop, 2 ** (ids.count() // self.bucket_ids).bit_length()
            )
            bucketed_df = ids.select("*", self._bucket(segment.buckets)).repartition(
                segment.buckets, "bucket"
            )
            with ManagedDirectory.inside(self.folder) as staging:
                bucketed_df.write.partitionBy("bucket").parquet(str(staging))
                staging.commit_as(self.folder / segment.name)

    def known(self, df: DataFrame) -> DataFrame:
        """Return the logged IDs that also occur in ``df``. Null IDs never match."""
        segments = self._stretches()
        logged_ids = self.log.read(
            self.log.batch_names()[segments[-1].stop if segments else 0 :]
        ).select(self.column)
        ids = df.to(logged_ids.schema).distinct()
        if paths := self._touched_buckets(ids, segments):
            reader = self.folder.spark.read.schema(logged_ids.schema).option(
                "recursiveFileLookup", "true"
            )
            logged_ids = logged_ids.union(reader.parquet(*paths))
        return logged_ids.join(broadcast_if_small(ids), self.column, "left_semi")

    def _touched_buckets(
        self, ids: DataFrame, segments: list[_IndexSegment]
    ) -> list[str]:
        """Return bucket paths that may contain the IDs. Collects at most one row per bucket of the largest segment."""
        if not segments:
            return []
        bucket_rows = (
            ids.select(self._bucket(max(segment.buckets for segment in segments)))
            .distinct()
            .collect()
        )
        folders = (
            self.folder / segment.name / f"bucket={bucket}"
            for segment in segments
            for bucket in {row.bucket % segment.buckets for row in bucket_rows}
        )
        return [str(folder) for folder in folders if folder.exists()]


def _parse_name_numbers(name: str) -> list[int]:
    return [int(part) for part in name.split("_")]
