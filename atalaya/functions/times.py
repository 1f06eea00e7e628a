"""Expressions for timestamps, UTC time buckets and latencies, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

_LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 string into a timestamp, returning null if it is invalid.

    Accepts a valid ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of up to six digits
    and an optional ``Z`` or ``±HH:mm`` offset, which defaults to UTC. The patterns reject the many
    other formats that a cast would accept.
    """
    text = col(text) if isinstance(text, str) else text
    with_offset = when(
        text.rlike(rf"\A{_LOCAL_TIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"), text
    ).when(text.rlike(rf"\A{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp_ltz")


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-long window containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned, ``seconds``-long window containing the timestamp."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * 1_000_000
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def latency_ms(sent_at: Column | str, received_at: Column | str) -> Column:
    """Return the milliseconds between two timestamps, each truncated to milliseconds, or null if either is null."""
    return unix_millis(received_at) - unix_millis(sent_at)


def delivery_latency_ms(sent_at_str: Column | str, received_at: Column | str) -> Column:
    """Return a post's latency from the sender's timestamp string as a double, or 0 if the string is invalid."""
    return coalesce(
        latency_ms(parse_timestamp(sent_at_str), received_at).cast("double"), lit(0.0)
    )
