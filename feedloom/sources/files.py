"""Parquet output and file system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedloom.session import PARQUET_SETTINGS, default_settings


def write_parquet(rows: DataFrame, path: str, by: str | None = None) -> None:
    """Append ``rows`` to a Parquet folder, optionally partitioned by the ``by`` column."""
    with default_settings(rows.sparkSession, PARQUET_SETTINGS):
        rows.write.parquet(path, mode="append", partitionBy=by)


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute_path(self) -> str:
        """Return the absolute path, without the scheme or host."""
        return self._store.makeQualified(self._handle).toUri().getPath()

    def location(self) -> str:
        """Return the location for non-Hadoop libraries: a plain path if mounted, otherwise a full URI."""
        if self.is_mounted():
            return self.absolute_path()
        return (
            self._store.makeQualified(self._handle)
            .toUri()
            .toString()
            .replace("s3a://", "s3://", 1)
        )

    def is_mounted(self) -> bool:
        """Return whether the folder is on a local disk or network mount, rather than HDFS or an object store."""
        return self._store.getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._store.exists(self._handle)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._store.mkdirs(self._handle)
        return self

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder does not exist."""
        entries = self._store.listStatus(self._handle) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def files(self) -> pa.Table:
        """List all files recursively, with their relative path (``name``), ``size`` and ``modified`` time."""

        def walk(dir_path: object, prefix: str) -> Iterator[dict]:
            for entry in self._store.listStatus(dir_path):
                name = prefix + (path := entry.getPath()).getName()
                if entry.isDirectory():
                    yield from walk(path, f"{name}/")
                else:
                    yield {
                        "name": name,
                        "size": entry.getLen(),
                        "modified": 1000 * entry.getModificationTime(),
                    }

        schema = pa.schema(
            {
                "name": pa.string(),
                "size": pa.int64(),
                "modified": pa.timestamp("us", "UTC"),
            }
        )
        return pa.Table.from_pylist(list(walk(self._handle, "")), schema)

    @contextmanager
    def temporary(self, prefix: str, keep_on_failure: bool = False) -> Iterator[Folder]:
        """Yield a temporary subfolder and delete it on exit, unless an error occurs and ``keep_on_failure`` is set.

        The name is randomly generated, so cleanup can only remove output written within the context.
        """
        temp_folder = self / f"{prefix}-{uuid4().hex}"
        should_keep = keep_on_failure
        try:
            yield temp_folder
            should_keep = False
        finally:
            if not should_keep:
                self._store.delete(temp_folder._handle, True)

    def staging(self) -> AbstractContextManager[Folder]:
        """Return a temporary folder, hidden from Spark's readers, for staging files before ``move_to``."""
        return self.temporary("_staging")

    def move_to(self, target: Folder) -> None:
        """Rename the folder, so that readers of ``target`` see all of its files or none."""
        self._store.mkdirs(target._handle.getParent())
        if target.exists() or not self._store.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")
