"""Batch small numeric records into messages to reduce shuffle overhead.

With one row per token or shingle, Spark's per-row overhead far exceeds the data itself. Instead, all
records that a task sends to one group are serialized as a compressed NumPy array in a single row, called
a message. Spark groups messages by ``target`` like any other rows. Responses preserve request order, so
they need no join keys.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from atalaya.filesystem import ManagedDirectory, get_shared_dir
from atalaya.llm.batches import add_package_to_worker_path, run_start_mask
from atalaya.session import temporary_settings

MESSAGE_SCHEMA = "target long, origin long, payload binary, kind string"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    result = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        result[name] = values
    return result


def _fields(values: np.ndarray) -> list[np.ndarray]:
    """Split an array into its fields. Payloads are columnar, which compresses better than a row layout."""
    return (
        [values[name] for name in values.dtype.names]
        if values.dtype.names
        else [values]
    )


def _deserialize_into(buffer: bytes, out: np.ndarray) -> None:
    offset = 0
    for field in _fields(out):
        field[...] = np.frombuffer(buffer, field.dtype, field.size, offset).reshape(
            field.shape
        )
        offset += field.nbytes


def _argsort_by_address(addresses: np.ndarray) -> np.ndarray:
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def build_messages(
    kind: str, values: np.ndarray, targets: np.ndarray, origin: int
) -> pa.Table:
    """Build one message per target, preserving the order of its values."""
    order = _argsort_by_address(targets)
    targets = targets[order].astype(np.int64)
    starts = np.flatnonzero(run_start_mask(targets))
    compressor = zstandard.ZstdCompressor(level=1)
    chunks = np.split(values.take(order), starts)[1:]
    payloads = [
        compressor.compress(b"".join(field.tobytes() for field in _fields(chunk)))
        for chunk in chunks
    ]
    return pa.table(
        {
            "target": targets[starts],
            "origin": np.full(len(starts), origin, np.int64),
            "payload": pa.array(payloads, pa.binary()),
            "kind": pa.repeat(kind, len(starts)),
        }
    )


class Inbox:
    """The messages addressed to a single target."""

    def __init__(self, messages: pa.Table):
        self.parcels = messages
        self.address = messages["target"][0].as_py()

    def of_kind(self, kind: str) -> pa.Table:
        return self.parcels.filter(pc.equal(self.parcels["kind"], kind))

    def questions(
        self, kind: str, dtype: np.dtype | str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded values of ``kind`` and their origins, sorted by origin regardless of arrival order."""
        messages = self.of_kind(kind)
        origins = messages["origin"].to_numpy()
        decompressor = zstandard.ZstdDecompressor()
        order = np.argsort(origins)
        payloads = [messages["payload"][i].as_buffer() for i in order.tolist()]
        sizes = (
            np.array(list(map(zstandard.frame_content_size, payloads)), np.int64)
            // np.dtype(dtype).itemsize
        )
        values = np.empty(sizes.sum(), dtype)
        for payload, chunk in zip(payloads, np.split(values, np.cumsum(sizes))):
            _deserialize_into(decompressor.decompress(payload), chunk)
        return values, np.repeat(origins[order], sizes)

    def values(self, kind: str, dtype: np.dtype | str) -> np.ndarray:
        return self.questions(kind, dtype)[0]

    def answers(
        self, kind: str, dtype: np.dtype | str, request_targets: np.ndarray
    ) -> np.ndarray:
        """Return the responses to the values sent to ``request_targets``, in the original request order."""
        inverse_order = np.empty(len(request_targets), np.int64)
        inverse_order[_argsort_by_address(request_targets)] = np.arange(
            len(request_targets)
        )
        return self.values(kind, dtype).take(inverse_order)

    def send(self, kind: str, values: np.ndarray, targets: np.ndarray) -> pa.Table:
        return build_messages(kind, values, targets, self.address)

    def keep(
        self, kind: str, values: np.ndarray, origins: np.ndarray | None = None
    ) -> pa.Table:
        """Build self-addressed messages for a later step, optionally recording an origin for each value."""
        messages = self.send(
            kind,
            values,
            np.zeros(len(values), np.int64) if origins is None else origins,
        )
        return messages.select(["origin", "target", "payload", "kind"]).rename_columns(
            messages.column_names
        )


def deliver(
    messages_df: DataFrame,
    num_targets: int,
    handler: Callable[[Inbox], Iterable[pa.Table]],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by target, apply ``handler`` to each group, and concatenate the resulting tables.

    Targets are numbered from 0 and similar in size, so they are partitioned round-robin rather than by hash.
    """
    spark = messages_df.sparkSession
    add_package_to_worker_path(spark)
    num_partitions = min(
        num_targets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = messages_df.withColumn(
        "task", (col("target") % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned_df.groupBy("task", "target").applyInArrow(
        lambda group: pa.concat_tables(handler(Inbox(group.drop_columns("task")))),
        schema,
    )


class Depot:
    """A temporary message store under the shared directory, partitioned by kind and deleted on context exit."""

    def __init__(self, messages_df: DataFrame):
        spark = messages_df.sparkSession
        self._folder = ManagedDirectory.inside(get_shared_dir(spark), "atalaya-scratch")
        with temporary_settings(spark, lambda: _SHUFFLE_CLEANUP_CONF):
            messages_df.write.partitionBy("kind").parquet(
                str(self._folder), compression="none"
            )
        self._folder.remove_at_exit()
        self._parcels = spark.read.schema(MESSAGE_SCHEMA).parquet(str(self._folder))

    def read(self, *kinds: str) -> DataFrame:
        return self._parcels.filter(col("kind").isin(*kinds))

    def discard(self, kind: str) -> None:
        """Delete the partition for ``kind`` to free storage once its messages are no longer needed."""
        ManagedDirectory(self._folder.spark, self._folder / f"kind={kind}").remove()

    def remove(self) -> None:
        self._folder.remove()

    def __enter__(self) -> "Depot":
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()
