"""Encode and decode posts as JSON messages on the raw topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from atalaya.functions.records import parse_json_object, to_json_line
from atalaya.functions.text import null_to_empty, trim_whitespace
from atalaya.functions.times import delivery_latency_ms
from atalaya.operators.layout import with_pushdown_barrier
from atalaya.schemas import MESSAGE, POST
from atalaya.sources.topics import RAW_COMMENTS, RAW_TWEETS

MICROBLOG_SOURCES = ("twitter", "mastodon")
POST_FIELDS = (
    "post_id",
    "original_id",
    "text",
    "source",
    "origin",
    "author",
    "timestamp",
    "lang",
    "metadata",
)
MESSAGE_FIELDS = (
    "message_id",
    "topic",
    "partition_no",
    "msg_key",
    "payload",
    "received_at",
)
QUARANTINED_MESSAGE = f"{MESSAGE}, status string"


def raw_topic() -> Column:
    """Return the raw topic for a post's ``source``."""
    return when(col("source").isin(*MICROBLOG_SOURCES), RAW_TWEETS).otherwise(
        RAW_COMMENTS
    )


def post_payload() -> Column:
    """Encode the ``POST_FIELDS`` columns as a JSON payload."""
    return to_json_line(*POST_FIELDS)


def with_decoded_post(messages: DataFrame, schema: str = POST) -> DataFrame:
    """Add a decoded ``post`` column, which is null unless the payload is a complete JSON object.

    Pass a narrower schema to skip parsing fields the job doesn't need.
    """
    return with_pushdown_barrier(messages, "post", parse_json_object("payload", schema))


def payload_status() -> Column:
    """Return 'ok', 'empty' or 'malformed' for a message decoded by :func:`with_decoded_post`."""
    is_blank = trim_whitespace(null_to_empty("payload")) == ""
    return (
        when(col("post").isNotNull(), "ok")
        .when(is_blank, "empty")
        .otherwise("malformed")
    )


def rejected_message() -> Column:
    """Return a ``QUARANTINED_MESSAGE`` struct if the payload failed to parse, otherwise null."""
    return when(
        col("post").isNull(), struct(*MESSAGE_FIELDS, payload_status().alias("status"))
    )


def message_latencies(messages: DataFrame) -> DataFrame:
    """Return each raw message's ``post_id`` and ``latency_ms`` (0 if the send time is missing or invalid)."""
    return with_decoded_post(messages, "post_id string, timestamp string").select(
        "message_id",
        "topic",
        "partition_no",
        "received_at",
        expr("coalesce(post.post_id, '') AS post_id"),
        delivery_latency_ms("post.timestamp", "received_at").alias("latency_ms"),
    )
