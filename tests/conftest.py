import os
from pathlib import Path

import pytest

from atalaya.schemas import TABLES
from atalaya.session import build_session
from tests import awkward
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short queries, so the JVM's optimising JIT compiler isn't worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        # A time zone with a half-hour offset and daylight saving exposes any result that isn't in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        write_table(tmp_dir, name, rows)
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(tmp_dir, name, [])
    return str(tmp_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
