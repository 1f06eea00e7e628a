"""Publish posts to the raw topics and parse the messages read from them."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atalaya.filesystem import resolve_output_dir
from atalaya.functions.text import empty_to_null
from atalaya.operators.layout import repartition_if_small
from atalaya.schemas import POST
from atalaya.sources.corpus_files import select_corpus_lines, parse_corpus_records
from atalaya.sources.posts import (
    QUARANTINED_MESSAGE,
    payload_status,
    post_payload,
    raw_topic,
    with_decoded_post,
)
from atalaya.sources.stores import BatchLog, append_routed, new_batch_name
from atalaya.sources.tables import read_numbered_lines, read_table
from atalaya.sources.topics import FolderTopics, Topics, as_messages

# Corpus files in order of preference.
CORPUS_FILES = ("corpus.jsonl", "sample.jsonl")

DECODED_POST = f"message_id bigint, topic string, partition_no int, received_at timestamp, status string, {POST}"


def parse_raw_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw messages into the ``posts`` table, routing unparseable ones to ``quarantine``.

    Both tables are written in a single pass. Returns one row per input message.
    """
    output_path = resolve_output_dir(spark, out_dir)
    batch_name = new_batch_name("parsed")
    decoded = with_decoded_post(
        repartition_if_small(read_table(spark, data_dir, "raw_messages"), "message_id")
    )
    routed = decoded.withColumn("status", payload_status()).selectExpr(
        "* EXCEPT (post, payload)",
        "post.*",
        "IF(post IS NULL, payload, NULL) AS payload",
        "IF(post IS NULL, 'quarantine', 'posts') AS destination",
    )
    append_routed(routed, "destination", output_path, batch_name)

    posts = BatchLog(output_path / "posts", DECODED_POST).read([batch_name])
    quarantine = BatchLog(output_path / "quarantine", QUARANTINED_MESSAGE).read(
        [batch_name]
    )
    fields = (
        "post_id",
        "text",
        "source",
        "origin",
        "author",
        "timestamp AS sent_at",
        "metadata.likes",
    )
    valid = posts.selectExpr("message_id", "status", *fields, "metadata.gold_label")
    rejected = quarantine.selectExpr(
        "message_id", "status", "IF(status = 'malformed', payload, NULL) AS bad_payload"
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def route_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Publish each raw post as JSON to its platform's topic, keyed by post ID, and return the messages."""
    messages = as_messages(
        read_table(spark, data_dir, "raw_posts").withColumnRenamed(
            "sent_at", "timestamp"
        ),
        raw_topic(),
        key=empty_to_null("post_id"),
        payload=post_payload(),
        sequence=col("msg_id"),
        sent_at=col("received_at"),
    )
    topics = topics or FolderTopics(resolve_output_dir(spark, out_dir) / "topics")
    topics.publish(messages, new_batch_name("routed"))
    return messages.selectExpr("message_id AS msg_id", "topic", "msg_key", "payload")


def build_replay_posts(records: DataFrame, replay_id: str) -> DataFrame:
    """Build posts from parsed corpus records, using the current timestamp as the send time.

    Post IDs are derived from the replay ID and line ID. Each replay therefore produces new IDs,
    while a retried task produces the same ones, so downstream jobs can deduplicate them.
    """
    return records.selectExpr(
        "line_id",
        f"md5(concat('{replay_id}/', string(line_id))) AS post_id",
        "coalesce(record.id, '') AS original_id",
        "coalesce(record.text, record.content, '') AS text",
        "coalesce(record.source, 'unknown') AS source",
        "coalesce(record.origin, '') AS origin",
        "coalesce(record.author, concat('user_', string(1000 + pmod(xxhash64(line_id), 900000)))) AS author",
        "current_timestamp() AS timestamp",
        "'es' AS lang",
        "struct(coalesce(record.subreddit, '') AS subreddit, coalesce(record.label, '') AS gold_label) AS metadata",
    ).withColumn("topic", raw_topic())


def replay_records(records: DataFrame, topics: Topics) -> DataFrame:
    """Publish numbered corpus records to the raw topics as new posts and return the posts."""
    posts = build_replay_posts(records, uuid.uuid4().hex)
    messages = as_messages(
        posts,
        col("topic"),
        key=col("post_id"),
        payload=post_payload(),
        sequence=col("line_id"),
        sent_at=col("timestamp"),
    )
    topics.publish(messages, new_batch_name("corpus"))
    return posts


def publish_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: Topics | None = None,
    files: str | None = None,
    file_names: Sequence[str] = CORPUS_FILES,
) -> DataFrame:
    """Replay the highest-priority non-empty corpus file to the raw topics once and return the published posts.

    Candidate files are read from the ``files`` directory if given, otherwise from the ``corpus_lines`` table.
    """
    lines = select_corpus_lines(
        read_numbered_lines(spark, data_dir, "corpus_lines", files), file_names
    )
    topics = topics or FolderTopics(resolve_output_dir(spark, out_dir) / "topics")
    posts = replay_records(
        parse_corpus_records(repartition_if_small(lines, "line_id")), topics
    )
    return posts.selectExpr(
        "* EXCEPT (timestamp, metadata, topic)", "metadata.*", "topic"
    )
