"""Spark session configuration and helpers for scoped settings, caching and concurrent actions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Unlike the default INT96, this encoding has statistics, so time filters skip row groups. It is also faster to write.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_settings_lock = Lock()
_settings_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = (
    WeakKeyDictionary()
)


def build_session(app_name: str) -> SparkSession:
    """Build a session for the CLI. Master, memory and parallelism are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        # Capturing call sites costs several JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode."""
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not explicitly set on the session.

    Settings are reference-counted: when contexts overlap across threads, a setting stays until the last one exits.
    """
    with _settings_lock:
        ref_counts = _settings_ref_counts.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not ref_counts[key]:
                spark.conf.set(key, settings[key])
            ref_counts[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                ref_counts[key] -= 1
                if not ref_counts[key]:
                    spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    for future in futures:
        future.result()
