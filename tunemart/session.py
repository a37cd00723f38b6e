"""SparkSession creation, temporary config overrides and concurrent execution of actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Compressed key columns are small but costly to process, so avoid over-coalescing partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, a JSON record is malformed if any of its objects has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_settings_lock = Lock()
# Active overrides: (session, config key) -> (reference count, original value).
_setting_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``spark-submit`` picks the default master."""
    builder = SparkSession.builder.appName("tunemart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value until the last context using it exits, in any thread."""
    with _settings_lock:
        ref_count, original = _setting_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        spark.conf.set(name, value)
        _setting_overrides[spark, name] = ref_count + 1, original
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original = _setting_overrides.pop((spark, name))
            if ref_count > 1:
                _setting_overrides[spark, name] = ref_count - 1, original
            else:
                spark.conf.set(name, original)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave executors idle."""
    with started(spark, dict(enumerate(tasks))) as futures:
        return [future.result() for future in futures.values()]


@contextmanager
def started(
    spark: SparkSession, tasks: Mapping[Any, Callable[[], Any]]
) -> Iterator[dict[Any, Future]]:
    """Submit Spark actions to a thread pool and yield their futures, keyed by name."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        yield {
            name: pool.submit(copy_context().run, wrap_target(tasks[name]))
            for name in tasks
        }
