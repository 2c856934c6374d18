"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Thread
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedloom.session import default_settings, is_local_mode
from feedloom.sources.files import Folder, write_parquet

_OBSERVATION_WAIT_SECONDS = 10
# Without this, the shuffle files of a completed write stay on disk until its plan is garbage-collected.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. Outside ``temporary_scratch``, it persists after the run."""
    return (
        f"{_temporary_root.get() or _get_application_root(spark)}/{label}-{uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a temporary scratch directory that is deleted on exit. Results must be saved before the block ends."""
    with Folder(spark, _get_application_root(spark)).temporary(
        "work"
    ) as folder, _use_scratch_root(folder):
        yield


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to clean up its intermediate tables and shuffle files.

    The job's first argument must be a DataFrame. Only its result is kept in scratch storage.
    """

    @wraps(job)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = rows.sparkSession
        path = make_scratch_path(spark, "rows")
        with default_settings(spark, _RELEASE_SHUFFLES), temporary_scratch(spark):
            result = job(rows, *args, **kwargs)
            write_parquet(result, path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives Catalyst accurate size statistics
    for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_small_batches(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` using small Arrow batches, for Python steps that process long texts.

    Spark's default batch of 10,000 such texts takes tens of megabytes, and each running task holds several times that.
    """
    with default_settings(rows.sparkSession, _SMALL_BATCHES):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, *measures: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``rows`` and return them with the values of the ``measures`` aggregates, observed during the write."""
    observation, metrics = Observation(), {}
    names = [f"measure_{index}" for index in range(len(measures))]
    materialized = materialize(
        rows.observe(
            observation,
            *(measure.alias(name) for measure, name in zip(measures, names)),
        )
    )

    # Observed metrics are delivered through Spark's listener bus, which may drop them under load.
    listener = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    listener.start()
    listener.join(_OBSERVATION_WAIT_SECONDS)
    return materialized, (
        [metrics[name] for name in names]
        if metrics
        else list(materialized.agg(*measures).first())
    )


class IterationTables(ExitStack):
    """Manages the intermediate tables of an iterative job. Each is deleted by ``keep_only`` or on exit."""

    def __init__(self) -> None:
        super().__init__()
        self._holders: dict[DataFrame, ExitStack] = {}

    def write(self, rows: DataFrame, *measures: Column) -> tuple[DataFrame, list[Any]]:
        """Call ``materialize_with_metrics`` and track the resulting table for cleanup."""
        spark = rows.sparkSession
        stack = self.enter_context(ExitStack())
        with _use_scratch_root(
            stack.enter_context(
                Folder(spark, _get_application_root(spark)).temporary("step")
            )
        ):
            materialized, metrics = materialize_with_metrics(rows, *measures)
        self._holders[materialized] = stack
        return materialized, metrics

    def keep_only(self, table_to_keep: DataFrame) -> None:
        """Delete all tables written so far except ``table_to_keep``."""
        for table in [table for table in self._holders if table is not table_to_keep]:
            self._holders.pop(table).close()


@contextmanager
def _use_scratch_root(folder: Folder) -> Iterator[None]:
    token = _temporary_root.set(folder.path)
    try:
        yield
    finally:
        _temporary_root.reset(token)


def _get_application_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/feedloom/{sc.applicationId}"
