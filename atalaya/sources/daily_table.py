"""A table partitioned by day, with atomic overwrites of selected partitions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from atalaya.filesystem import Location, ManagedDirectory
from atalaya.functions.times import utc_date
from atalaya.sources.stores import read_source_manifests, write_source_manifest
from atalaya.sources.tables import empty_table

UNDATED_PARTITION = "undated"


def to_day_partition(timestamp_col: Column | str) -> Column:
    """Return the partition value for a timestamp: its UTC date, or ``UNDATED_PARTITION`` if null."""
    return coalesce(utc_date(timestamp_col).cast("string"), lit(UNDATED_PARTITION))


class DailyTable:
    """Stores each write as a versioned directory of ``day=...`` partitions, with an index of each day's version.

    The cost of reading or overwriting a partition is therefore independent of the history's length. Like the
    other stores, it requires atomic renames and supports one writer at a time.
    """

    # A writer retains its own superseded partitions for this many writes so in-flight readers can finish.
    GRACE_WRITES = 8

    def __init__(self, folder: Location, schema: str, timestamp_col: Column | str):
        self.folder = folder
        self.schema = schema
        self.day = to_day_partition(timestamp_col)
        self._own_days: dict[str, ManagedDirectory] = {}
        self._superseded: list[list[ManagedDirectory]] = []

    def _index(self) -> dict:
        if versions := self.folder.names():
            return json.loads((self.folder / versions[-1] / "_index.json").read_text())
        return {"write": 0, "position": None, "days": {}}

    def has_reached(self, position: int) -> bool:
        """Return whether the last write committed this position or a later one."""
        committed_position = self._index()["position"]
        return committed_position is not None and committed_position >= position

    def sources(self) -> list[list]:
        return read_source_manifests(self.folder)

    def days(self) -> list[str]:
        return sorted(self._index()["days"])

    def days_in(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct day partition values in ``df``."""
        return sorted(day for (day,) in df.select(self.day).distinct().collect())

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows for the given days, or for all days by default."""
        versions = self._index()["days"]
        selected_days = versions.keys() if days is None else versions.keys() & set(days)
        if not selected_days:
            return empty_table(self.folder.spark, self.schema)
        paths = [
            str(self.folder / f"{versions[day]:010d}" / f"day={day}")
            for day in sorted(selected_days)
        ]
        return (
            self.folder.spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def rewrite(
        self,
        days: Iterable[str],
        df: DataFrame,
        position: int | None = None,
        sources: Sequence[tuple] = (),
    ) -> None:
        """Overwrite ``days`` with ``df``, recording the position and source files in the same commit."""
        index, replaced_days = self._index(), set(days)
        version = index["write"] + 1
        with ManagedDirectory.inside(self.folder) as staging:
            df.withColumn("day", self.day).write.partitionBy("day").parquet(
                str(staging)
            )
            written_days = [name.removeprefix("day=") for name in staging.names()]
            retained = {
                day: day_version
                for day, day_version in index["days"].items()
                if day not in replaced_days
            }
            index = {
                "write": version,
                "position": position,
                "days": retained | dict.fromkeys(written_days, version),
            }
            (staging / "_index.json").create_text(json.dumps(index))
            write_source_manifest(staging, sources)
            committed = staging.commit_as(self.folder / f"{version:010d}")
        self._superseded.append(
            [self._own_days.pop(day) for day in replaced_days & self._own_days.keys()]
        )
        for day in written_days:
            owns_version = len(written_days) == 1 and not sources
            self._own_days[day] = (
                committed
                if owns_version
                else ManagedDirectory(committed.spark, committed / f"day={day}")
            )
        if len(self._superseded) > self.GRACE_WRITES:
            for folder in self._superseded.pop(0):
                folder.remove()
