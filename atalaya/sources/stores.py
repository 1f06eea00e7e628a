"""Output stores that stay consistent across job failures and retried writes.

Every store writes to a hidden staging directory and commits by renaming it. Like streaming checkpoints,
this requires a file system with atomic renames. Each store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from atalaya.filesystem import Location, ManagedDirectory
from atalaya.functions.records import JSON_WRITE_OPTIONS
from atalaya.operators.groups import last_per_key
from atalaya.sources.tables import get_max_batch_bytes, empty_table


def new_batch_name(producer: str) -> str:
    """Generate a batch name that is unique across runs."""
    return f"{producer}-{uuid.uuid4().hex}"


def write_source_manifest(folder: Location, files: Sequence[tuple]) -> None:
    """Write a manifest of input files to a staging directory before it is committed."""
    if files:
        (folder / "_sources.json").create_text(json.dumps(files))


def read_source_manifests(parent: Location) -> list[list]:
    """Return the input files listed in the manifests of the committed directories under ``parent``."""
    manifests = (parent / name / "_sources.json" for name in parent.names())
    return [
        file
        for manifest in manifests
        if manifest.exists()
        for file in json.loads(manifest.read_text())
    ]


class _OutputStore:
    def __init__(self, folder: Location, schema: str, file_format: str = "parquet"):
        self.folder = folder
        self.schema = schema
        self.file_format = file_format

    def _save(self, df: DataFrame, target: Location) -> None:
        options = (
            {**JSON_WRITE_OPTIONS, "ignoreNullFields": "false"}
            if self.file_format == "json"
            else {}
        )
        df.write.format(self.file_format).options(**options).save(str(target))

    def _load(self, folders: Sequence[Location]) -> DataFrame:
        if not folders:
            return empty_table(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).format(self.file_format)
        return reader.option("recursiveFileLookup", "true").load(
            [str(folder) for folder in folders]
        )


class BatchLog(_OutputStore):
    """An append-only directory of named batches. Appends are idempotent by batch name."""

    def append(
        self, df: DataFrame, batch_name: str, sources: Sequence[tuple] = ()
    ) -> None:
        # A replayed batch must still be computed to advance the streaming state.
        with ManagedDirectory.inside(self.folder) as staging:
            self._save(df, staging)
            write_source_manifest(staging, sources)
            if not (self.folder / batch_name).exists():
                staging.commit_as(self.folder / batch_name)

    def batch_names(self) -> list[str]:
        return self.folder.names()

    def sources(self) -> list[list]:
        return read_source_manifests(self.folder)

    def read(self, batch_names: Sequence[str] | None = None) -> DataFrame:
        """Read the named batches (all by default), skipping any that don't exist."""
        folders = (
            [self.folder]
            if batch_names is None
            else [self.folder / name for name in batch_names]
        )
        return self._load([folder for folder in folders if folder.exists()])

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream existing and future batches, limiting each micro-batch by ``max_files`` if set, otherwise by bytes."""
        self.folder.create_folder()
        reader = self.folder.spark.readStream.schema(self.schema).format(
            self.file_format
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", get_max_batch_bytes(self.folder.spark)
            )
        return reader.option("recursiveFileLookup", "true").load(str(self.folder))


def append_routed(
    df: DataFrame,
    route_col: str,
    parent: Location,
    batch_name: str,
    subfolder_fn: Callable[[Location], str] | None = None,
) -> None:
    """Append each row to the Parquet :class:`BatchLog` named by its ``route_col`` value, in a single pass.

    ``subfolder_fn`` receives the staged output before commit and returns the batch subfolder to store it in.
    """
    with ManagedDirectory.inside(parent) as staging:
        df.write.partitionBy(route_col).parquet(str(staging))
        targets = {
            name: parent / name.removeprefix(f"{route_col}=") / batch_name
            for name in staging.names()
        }
        pending_targets = {
            name: target for name, target in targets.items() if not target.exists()
        }
        subfolder = subfolder_fn(staging) if subfolder_fn and pending_targets else None
        for name, target in pending_targets.items():
            batch_path = staging / name
            if subfolder:
                batch_path = staging / f"_{name}"
                (staging / name).move_to(batch_path / subfolder)
            batch_path.move_to(target)


class Version(NamedTuple):
    """A single write to a :class:`StoredTable`. All of its metadata is encoded in the directory name."""

    number: int
    is_full: bool
    position: int | None

    @property
    def name(self) -> str:
        position = "" if self.position is None else f"_{self.position}"
        return f"{self.number:010d}_{'full' if self.is_full else 'changes'}{position}"

    @classmethod
    def parse(cls, name: str) -> Version:
        number, kind, *position = name.split("_")
        return cls(int(number), kind == "full", int(position[0]) if position else None)


class StoredTable(_OutputStore):
    """A versioned table. Each overwrite or upsert adds a version, so a failed write leaves the table unchanged.

    A write can record a ``position``, such as a batch ID or log offset. It is committed atomically with
    the data, so a job recovering from a crash can check whether an input was already processed.
    """

    # Upserts write only the changed rows. After this many, the table is compacted into a full snapshot.
    MAX_CHANGE_VERSIONS = 12
    # A writer retains its own superseded versions for this many writes so in-flight readers can finish.
    GRACE_VERSIONS = 8

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        super().__init__(folder, schema, file_format)
        self.key = list(key)
        self._own_versions: dict[int, ManagedDirectory] = {}

    def versions(self) -> list[Version]:
        return [Version.parse(name) for name in self.folder.names()]

    def position(self) -> int | None:
        """Return the position committed by the last write."""
        versions = self.versions()
        return versions[-1].position if versions else None

    def has_reached(self, position: int) -> bool:
        committed_position = self.position()
        return committed_position is not None and committed_position >= position

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``keys_df``."""
        active_versions = _versions_since_last_snapshot(self.versions())
        df = self._load([self.folder / version.name for version in active_versions])
        if len(active_versions) > 1:
            df = df.selectExpr("*", "_metadata.file_path AS _file")
        if keys_df is not None:
            df = df.join(keys_df, self.key, "left_semi")
        return (
            last_per_key(df, self.key, "_file").drop("_file")
            if len(active_versions) > 1
            else df
        )

    def replace(self, df: DataFrame, position: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`."""
        self._add_version(df, True, position)

    def upsert(self, df: DataFrame, position: int | None = None) -> None:
        """Insert rows with new keys and update those with existing keys. Keys in ``df`` must be unique."""
        active_versions = _versions_since_last_snapshot(self.versions())
        self._add_version(df, not active_versions or not self.key, position)
        if len(active_versions) >= self.MAX_CHANGE_VERSIONS:
            self.replace(self.read(), position)

    def _add_version(self, df: DataFrame, is_full: bool, position: int | None) -> None:
        versions = self.versions()
        version = Version(versions[-1].number + 1 if versions else 1, is_full, position)
        with ManagedDirectory.inside(self.folder) as staging:
            self._save(df, staging)
            self._own_versions[version.number] = staging.commit_as(
                self.folder / version.name
            )
        retained = _versions_since_last_snapshot(versions[: -self.GRACE_VERSIONS])
        for number in [
            number
            for number in self._own_versions
            if retained and number < retained[0].number
        ]:
            self._own_versions.pop(number).remove()


def _versions_since_last_snapshot(versions: Sequence[Version]) -> Sequence[Version]:
    start = max(
        (index for index, version in enumerate(versions) if version.is_full), default=0
    )
    return versions[start:]
