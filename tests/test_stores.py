"""Tests for stored tables, batch logs, topics and the shared directory."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from atalaya.concurrency import run_concurrently
from atalaya.filesystem import Location, materialize, resolve_output_dir, get_shared_dir
from atalaya.schemas import MESSAGE
from atalaya.sources.daily_table import DailyTable
from atalaya.sources.ledger import CommitLog
from atalaya.sources.stores import BatchLog, StoredTable
from atalaya.sources.topics import FolderTopics, KafkaTopics

SCHEMA = "key int, value string"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path / "with space")


def rows(spark, *pairs):
    return spark.sql(
        f"FROM VALUES {', '.join(map(repr, pairs))} AS rows (key, value) SELECT *"
    )


def make_failing_df(spark):
    return spark.range(2).selectExpr(
        "int(id) AS key", "IF(id = 1, raise_error('broken'), 'x') AS value"
    )


def test_upsert_updates_matching_keys_and_preserves_other_rows(spark, folder):
    table = StoredTable(folder, SCHEMA, ["key"])
    assert table.read().collect() == [] and table.position() is None
    table.upsert(rows(spark, (1, "a"), (2, "b")), position=-5)
    table.upsert(rows(spark, (2, "c"), (3, "d")), position=-1)
    reopened = StoredTable(folder, SCHEMA, ["key"])
    assert dict(reopened.read().collect()) == {1: "a", 2: "c", 3: "d"}
    assert reopened.has_reached(-1) and not reopened.has_reached(0)


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(folder, SCHEMA)
    table.replace(rows(spark, (1, "a")), position=1)
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark), position=2)
    assert table.read().collect() == [(1, "a")] and table.position() == 1


def test_writer_compacts_and_deletes_only_its_own_old_versions(spark, folder):
    StoredTable(folder, SCHEMA, ["key"]).upsert(rows(spark, (9, "from an earlier run")))
    table = StoredTable(folder, SCHEMA, ["key"])
    table.MAX_CHANGE_VERSIONS, table.GRACE_VERSIONS = 3, 2
    for step in range(12):
        table.upsert(rows(spark, (step % 2, str(step))), position=step)
    assert dict(table.read().collect()) == {0: "10", 1: "11", 9: "from an earlier run"}
    version_numbers = [version.number for version in table.versions()]
    assert version_numbers[0] == 1 and version_numbers[1] > 5 and table.position() == 11


def test_batch_append_is_atomic_and_idempotent(spark, folder):
    log = BatchLog(folder, SCHEMA, "json")
    log.append(rows(spark, (1, "ñ")), "first")
    log.append(rows(spark, (1, "ñ")), "first")
    with pytest.raises(PySparkException):
        log.append(make_failing_df(spark), "second")
    log.append(rows(spark, (3, "c")), "third")
    assert sorted(log.read().collect()) == [(1, "ñ"), (3, "c")]
    assert log.read(["second", "third"]).collect() == [(3, "c")]


def test_folder_topics_route_messages_and_ignore_duplicate_batches(spark, folder):
    sent = [
        (n, topic, 0, key, "{}", datetime(2025, 1, 1))
        for n, (topic, key) in enumerate(["ak", "bk", ("a", None)])
    ]
    topics = FolderTopics(folder)
    for _ in range(2):
        topics.publish(spark.createDataFrame(sent, MESSAGE), "batch")
    assert sorted(topics.read("a", "b", "silent").collect()) == sent
    assert topics.read("b").count() == 1


def test_kafka_records_convert_to_messages_with_unique_ordered_ids(spark):
    positions = [
        (topic, partition, offset)
        for offset in (0, 1, 10**9)
        for topic in "ab"
        for partition in (0, 2)
    ]
    kafka_df = spark.createDataFrame(
        [
            (None, "ñ".encode(), *position, datetime(2025, 1, 1))
            for position in positions
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = KafkaTopics.from_records(kafka_df, ["b", "a"])
    assert messages_df.dtypes == spark.createDataFrame([], MESSAGE).dtypes
    ids = [message.message_id for message in messages_df.collect()]
    assert ids == sorted(set(ids))
    assert KafkaTopics.to_records(messages_df).first().asDict() == {
        "topic": "a",
        "key": None,
        "value": "ñ",
    }


def test_kafka_partition_exceeding_message_id_capacity_raises(spark):
    kafka_df = spark.sql(
        "SELECT '' key, '' value, 'a' topic, 4096 AS partition, 0L AS offset, now() AS timestamp"
    )
    with pytest.raises(PySparkException, match="4096 partitions"):
        KafkaTopics.from_records(kafka_df, ["a"]).collect()


def test_concurrent_commit_log_appends_do_not_lose_updates(spark, folder):
    def increment_counter():
        return [
            CommitLog(folder).append(
                lambda last_entry: {"n": last_entry.get("n", 0) + 1}
            )["n"]
            for _ in range(5)
        ]

    assert sorted(sum(run_concurrently(spark, *[increment_counter] * 4), [])) == list(
        range(1, 21)
    )


def test_daily_table_overwrites_partitions_atomically(spark, folder):
    def make_daily_df(value, *days):
        days_df = spark.range(days[0], days[-1] + 1, numPartitions=1)
        return days_df.selectExpr(
            "timestamp_seconds(id * 86400) AS at", f"{value} AS value"
        )

    table = DailyTable(folder, "at timestamp, value int", "at")
    table.GRACE_WRITES = 1
    table.rewrite(["1970-01-01", "1970-01-02", "1970-01-03"], make_daily_df(0, 0, 1, 2))
    for step in range(1, 5):
        table.rewrite(
            ["1970-01-02", "1970-01-03"], make_daily_df(step, 1), position=step
        )
    with pytest.raises(PySparkException):
        table.rewrite(
            ["1970-01-01"], make_daily_df("int(raise_error('broken'))", 0), position=5
        )
    assert sorted(row.value for row in table.read().collect()) == [0, 4]
    assert (
        table.has_reached(4) and not table.has_reached(5) and len(folder.names()) == 3
    )


def test_write_text_overwrites_existing_file(spark, tmp_path):
    file = Location(spark, tmp_path) / "reports" / "report.json"
    file.write_text("older and longer")
    file.write_text("ñ")
    assert (tmp_path / "reports" / "report.json").read_text("utf-8") == "ñ"
    assert Location(spark, tmp_path / "reports").names() == ["report.json"]


def test_intermediate_results_and_default_outputs_use_shared_dir(spark):
    shared_dir = get_shared_dir(spark).qualified().partition(":")[2]
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())
    assert shared_dir in resolve_output_dir(spark, None).qualified()


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
