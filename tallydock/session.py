"""Spark session setup and job tuning configuration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 64

# Defaults applied while jobs run, unless the session has set them explicitly.
TUNING_CONF = {
    # Spark assumes a 4 MB open cost per file when planning a scan. With many small source files,
    # that produces tiny tasks and output files, and leaves a large file in a few oversized splits.
    "spark.sql.files.openCostInBytes": str(32 * 1024),
    # Split a skewed join key even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A strict load overflows the default cache of 100 classes, forcing each step to recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_conf_lock = Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources normally come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in TUNING_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override a session's SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Like :func:`overridden`, but only apply settings that the session has not set explicitly.

    Blocks may overlap across threads. Each setting is reference counted and is unset when the last
    block using it exits.
    """
    with _conf_lock:
        managed_keys = [
            n
            for n in settings
            if (spark, n) in _conf_ref_counts or not spark.conf.get(n, None)
        ]
        for name in managed_keys:
            if (spark, name) not in _conf_ref_counts:
                spark.conf.set(name, settings[name])
            _conf_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _conf_lock:
            for name in managed_keys:
                _conf_ref_counts[spark, name] -= 1
                if not _conf_ref_counts[spark, name]:
                    del _conf_ref_counts[spark, name]
                    spark.conf.unset(name)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of one per path."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run Spark jobs concurrently in the caller's job group and wait for all results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
