"""Tests for id lookups in the hash-bucketed index of a growing log."""

import pytest

from atalaya.filesystem import Location
from atalaya.sources.id_index import IdIndex
from atalaya.sources.stores import BatchLog


def make_index(spark, base_dir, bucket_ids):
    log = BatchLog(Location(spark, base_dir / "log"), "id string")
    return IdIndex(
        log, "id", Location(spark, base_dir / "index"), fan_in=2, bucket_ids=bucket_ids
    )


def ids(spark, start, stop, step=1):
    return spark.range(start, stop, step, 1).selectExpr("string(id)")


def known(index, lookup_df):
    return sorted(int(row.id) for row in index.known(lookup_df).collect())


def test_lookup_finds_ids_in_large_and_small_segments_and_unindexed_batches(
    spark, tmp_path
):
    index = make_index(spark, tmp_path, bucket_ids=8)
    lookup_df = ids(spark, 0, 100, 3).union(spark.sql("VALUES ('3'), (NULL)"))
    assert known(index, lookup_df) == []
    for batch in range(7):
        index.log.append(ids(spark, 10 * batch, 10 * batch + 10), str(batch))
        index.extend()
    assert known(index, lookup_df) == list(range(0, 70, 3))
    assert known(index, lookup_df.limit(0)) == []
    assert len(index.known(ids(spark, 5, 6)).inputFiles()) <= 3


def test_lookup_scan_size_stays_bounded_as_history_grows(spark, tmp_path):
    for size in (100, 3000):
        index = make_index(spark, tmp_path / str(size), bucket_ids=250)
        for batch in range(2):
            index.log.append(ids(spark, size * batch, size * (batch + 1)), str(batch))
        index.extend()
        matched_df = index.known(ids(spark, 7, 8))
        assert (
            matched_df.collect() == [("7",)]
            and spark.read.parquet(*matched_df.inputFiles()).count() <= 250
        )


def test_lookup_finds_all_ids_after_empty_batches_and_failed_extend(
    spark, tmp_path, monkeypatch
):
    index = make_index(spark, tmp_path, bucket_ids=8)
    for batch in range(2):
        index.log.append(ids(spark, 0, 0), str(batch))
    index.extend()
    for batch in range(2, 4):
        index.log.append(ids(spark, batch, batch + 1), str(batch))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "move_to", lambda *_: 1 / 0)
        index.extend()
    assert known(index, ids(spark, 0, 9)) == [2, 3]
    index.extend()
    assert known(index, ids(spark, 0, 9)) == [2, 3] and len(index.folder.names()) == 2
