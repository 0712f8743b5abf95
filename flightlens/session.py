"""Helpers for creating a Spark session and for working in a caller-owned session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, and casting 25 string columns in one
# generated method exceeds that. With this limit Spark splits such code into compilable methods.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    # Loads run many short jobs over wide rows. These settings let them reuse generated code and
    # avoid the overhead of capturing the Python call site of every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Prevent long-running streams from accumulating unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and resources come from ``spark-submit``.

    Library functions work in any session, with ANSI mode on or off and in any time zone.
    """
    builder = SparkSession.builder.appName("flightlens")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for the config keys that are unset in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def listing_parallelism_settings(spark: SparkSession) -> dict[str, str]:
    """Return the setting that stops Spark from launching a task per path just to get its size."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to ``listing_parallelism_settings`` while reading many paths."""
    return default_settings(spark, listing_parallelism_settings(spark))


@contextmanager
def side_by_side(
    spark: SparkSession, at_once: int | None = None
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a callable to a thread pool under the caller's job group.

    Calls start in submission order, and the context waits for all of them on exit. Exceptions are
    re-raised by the ``result`` method of the corresponding future.
    """
    with ThreadPoolExecutor(at_once) as pool:

        def submit(func: Callable, *args: object) -> Future:
            return pool.submit(inheritable_thread_target(spark)(func), *args)

        yield submit
