"""SparkSession setup for the CLI and tests, and temporary configuration overrides."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# These settings don't affect results, so jobs can also run in an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The five streaming jobs together run more distinct plans per batch than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query runs in its own session; disabling isolation lets them share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM lowercases text twice as fast as ICU.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every Column slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``master=None`` defers to spark-submit."""
    builder = SparkSession.builder.appName("atalaya").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not set in the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` without overriding existing session settings."""
    with _override_settings(spark, get_unset_defaults(spark, defaults)):
        yield


@contextmanager
def temporary_settings(
    spark: SparkSession, choose: Callable[[], Mapping[str, str]]
) -> Iterator[None]:
    """Temporarily apply the settings returned by ``choose``, holding a lock until the context exits."""
    with _SETTINGS_LOCK, _override_settings(spark, choose()):
        yield
