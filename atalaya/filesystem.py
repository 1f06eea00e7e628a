"""Hadoop file system paths and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from atalaya.session import is_local


@cache
def _get_hadoop_class(jvm: object, name: str):
    return getattr(jvm, f"org.apache.hadoop.fs.{name}")


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: object):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def _hadoop(self, class_name: str):
        return _get_hadoop_class(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._hadoop("Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Location) -> None:
        """Atomically rename this path to ``target``, which must not exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"can't move {self} to {target}")

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._path, epoch_millis, -1)

    def read_text(self) -> str:
        """Read the whole file into a string. Intended for small files."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, chunks: str | Iterable[str]) -> None:
        """Write a new file in chunks. The write is not atomic, so readers may see partial content."""
        stream = self._file_system.create(self._path, False)
        try:
            for chunk in [chunks] if isinstance(chunks, str) else chunks:
                stream.write(bytearray(chunk, "utf-8"))
        finally:
            stream.close()

    def write_text(self, chunks: str | Iterable[str]) -> None:
        """Atomically create or overwrite the file."""
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        with ManagedDirectory.inside(
            Location(self.spark, self._path.getParent().toString()), "_draft"
        ) as temp_file:
            temp_file.create_text(chunks)
            file_context.rename(temp_file._path, self._path, options)


class ManagedDirectory(Location):
    """A directory created by this process. It is the only kind of path that the library deletes."""

    @classmethod
    def inside(cls, parent: Location, prefix: str = "_staging") -> ManagedDirectory:
        """Return a unique path under ``parent``. The default prefix hides it from Spark's readers."""
        return cls(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")

    def commit_as(self, target: Location) -> ManagedDirectory:
        self.move_to(target)
        return ManagedDirectory(self.spark, target)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> ManagedDirectory:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()


def get_shared_dir(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset.

    That session gets a new temporary folder, which lasts as long as the application.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="atalaya-")
        ManagedDirectory(spark, checkpoint_dir).remove_at_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def resolve_output_dir(spark: SparkSession, out_dir: object | None) -> Location:
    """Return a job's output directory: ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        Location(spark, out_dir)
        if out_dir
        else get_shared_dir(spark) / f"atalaya-output-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. The checkpoint survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that reads of large results benefit from column pruning."""
    scratch_dir = ManagedDirectory.inside(
        get_shared_dir(rows.sparkSession), "atalaya-scratch"
    )
    rows.write.parquet(str(scratch_dir))
    scratch_dir.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(str(scratch_dir))
