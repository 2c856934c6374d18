"""Factories for the scratch warehouses and checkpoints that plans write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedloom.session import is_local_mode
from feedloom.sources.files import Folder
from feedloom.sources.jdbc import JdbcWarehouse
from feedloom.sources.scratch import make_scratch_path
from feedloom.sources.tables import ParquetWarehouse
from feedloom.streaming.runner import Run

_JDBC_PREFIX = "spark.feedloom.jdbc."


def create_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create an empty Parquet warehouse in scratch space."""
    return ParquetWarehouse(spark, make_scratch_path(spark, "warehouse"))


def create_run(spark: SparkSession) -> Run:
    """Create a streaming run that starts from an empty checkpoint, processes the available data and stops."""
    return Run(make_scratch_path(spark, "checkpoint"))


def create_jdbc_warehouse(spark: SparkSession) -> JdbcWarehouse:
    """The database named by the settings ``spark.feedloom.jdbc.url``, ``.user``, ``.password`` and so on.

    Without them, a local session gets an empty embedded database, which no other process can reach.
    """
    settings = spark.conf.getAll.items()
    options = {
        key.removeprefix(_JDBC_PREFIX): value
        for key, value in settings
        if key.startswith(_JDBC_PREFIX)
    }
    if "url" in options:
        return JdbcWarehouse(spark, options.pop("url"), options)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {_JDBC_PREFIX}url to a database that all executors can reach"
        )
    database_dir = (
        Folder(spark, make_scratch_path(spark, "database")).create().absolute_path()
    )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{database_dir}/derby.log"
    )
    return JdbcWarehouse(spark, f"jdbc:derby:{database_dir}/tables;create=true")
