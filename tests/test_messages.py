"""Tests for publishing posts to the raw topics and parsing raw messages."""

import json

from atalaya.plans.messages import parse_raw_messages, publish_corpus, route_posts
from tests.support import (
    assert_same_rows,
    records,
    read_table_records,
    read_topic_messages,
    without_nulls,
)


def expected_topic(source):
    return "raw-tweets" if source in ("twitter", "mastodon") else "raw-comments"


def parse_corpus_record(line):
    try:
        record = json.loads(line.strip())
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    fields = without_nulls(record).items()
    return {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in fields
    }


def test_routed_payloads_match_source_posts(spark, data_dir, tmp_path):
    routed = {
        row["msg_id"]: row for row in records(route_posts(spark, data_dir, tmp_path))
    }
    posts = read_table_records(data_dir, "raw_posts")
    assert len(routed) == len(posts)
    for post in posts:
        message = routed[post.pop("msg_id")]
        assert (message["topic"], message["msg_key"]) == (
            expected_topic(post["source"]),
            post["post_id"] or None,
        )
        expected_payload = post | {
            "timestamp": post["sent_at"],
            "sent_at": None,
            "received_at": None,
        }
        assert json.loads(message["payload"]) == without_nulls(expected_payload)
    published = read_topic_messages(spark, tmp_path, "raw-tweets", "raw-comments")
    assert sorted(
        (m["message_id"], m["topic"], m["msg_key"], m["payload"]) for m in published
    ) == sorted(tuple(row.values()) for row in routed.values())


def test_every_message_is_written_to_posts_or_quarantine(spark, awkward_dir, tmp_path):
    statuses = dict(
        parse_raw_messages(spark, awkward_dir, tmp_path)
        .select("message_id", "status")
        .collect()
    )
    messages = read_table_records(awkward_dir, "raw_messages")
    read_parquet = spark.read.option("recursiveFileLookup", True).parquet
    valid = [
        {"message_id": message_id}
        for message_id, status in statuses.items()
        if status == "ok"
    ]
    assert_same_rows(read_parquet(str(tmp_path / "posts")).select("message_id"), valid)
    columns = "message_id", "topic", "payload"
    rejected = [
        {name: row[name] for name in columns}
        for row in messages
        if statuses[row["message_id"]] != "ok"
    ]
    assert_same_rows(
        read_parquet(str(tmp_path / "quarantine")).select(*columns), rejected
    )


def test_publish_corpus_sends_every_record_once(spark, data_dir, tmp_path):
    lines = [
        line
        for line in read_table_records(data_dir, "corpus_lines")
        if line["file_name"] == "corpus.jsonl"
    ]
    expected = {
        line["line_id"]: record
        for line in lines
        if (record := parse_corpus_record(line["line"])) is not None
    }
    posts = records(publish_corpus(spark, data_dir, tmp_path))
    assert sorted(post["line_id"] for post in posts) == sorted(expected)
    for post in posts:
        record = expected[post["line_id"]]
        assert "author" in record or post["author"].startswith("user_")
        assert post == {
            "line_id": post["line_id"],
            "post_id": post["post_id"],
            "original_id": record.get("id", ""),
            "text": record.get("text", record.get("content", "")),
            "source": record.get("source", "unknown"),
            "origin": record.get("origin", ""),
            "author": record.get("author", post["author"]),
            "lang": "es",
            "subreddit": record.get("subreddit", ""),
            "gold_label": record.get("label", ""),
            "topic": expected_topic(record.get("source")),
        }
    published = {
        m["msg_key"]: m
        for m in read_topic_messages(spark, tmp_path, "raw-tweets", "raw-comments")
    }
    assert len(published) == len(posts)
    for post in posts:
        message = published[post["post_id"]]
        payload = json.loads(message["payload"])
        assert (message["topic"], payload["text"]) == (
            post["topic"],
            post["text"],
        ) and payload["timestamp"]


def test_corpus_without_valid_records_falls_back_to_sample_and_replays_get_new_ids(
    spark, tmp_path
):
    # The truncated JSON line is synthetic test data.
    for name, line in {
        "corpus": '{"text": "cortado',
        "sample": '{"text": "muestra"}',
        "otro": "{}",
    }.items():
        (tmp_path / f"{name}.jsonl").write_text(line)
    (first,), (second,) = (
        publish_corpus(spark, "unused", files=tmp_path).collect() for _ in range(2)
    )
    assert first.text == second.text == "muestra" and first.post_id != second.post_id
