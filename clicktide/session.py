"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming jobs rebuild and recompile the same few dozen plans for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. The library works with any session."""
    builder = SparkSession.builder.appName("clicktide").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for work with per-partition overhead, e.g. a file or state store.

    In local mode the count is capped at the number of cores, as more partitions add no parallelism.
    """
    partitions = shuffle_partitions(spark)
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else partitions
    )


@contextmanager
def temporary_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Apply ``settings``, plus ``defaults`` for unset keys, and restore the config on exit."""
    with _settings_lock:
        fallbacks = {
            k: v for k, v in (defaults or {}).items() if spark.conf.get(k, None) is None
        }
        settings = {**fallbacks, **settings}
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
