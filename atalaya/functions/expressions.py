"""Helpers for building Spark SQL expressions."""

import json
import zlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, crc32, from_json, get, lit, transform


def quote_sql_strings(values: Iterable[str]) -> list[str]:
    """Quote values as Spark SQL string literals."""
    return [
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    ]


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a literal of the given type, using a single expression."""
    return from_json(lit(json.dumps(value)), data_type)


def build_literal_lookup(
    mapping: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a constant-time lookup function over a static mapping. Missing keys return null.

    Spark scans maps linearly, so the entries are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(mapping) // 8 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = typed_literal(buckets, f"array<map<string, {value_type}>>")
    return lambda key: get(
        bucket_maps, (crc32(key.cast("binary")) % len(buckets)).cast("int")
    )[key]


def bind(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row regardless of how ``body`` references it.

    The SQL equivalent is ``transform(array(value), name -> body)[0]``.
    """
    return transform(array(value), body)[0]
