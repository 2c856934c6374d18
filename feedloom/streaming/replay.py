"""Replay of stored rows as a time-ordered stream, for backtesting jobs whose results depend on arrival time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.dates import period_number
from feedloom.sources.files import Folder, write_parquet
from feedloom.sources.scratch import make_scratch_path
from feedloom.streaming.runner import Progress, Run

_PART = "part"


class Replay:
    """Splits rows into numbered partitions and publishes them to ``stream`` atomically, one at a time.

    The partitions are written in one pass without a shuffle, and can contain any number of files.
    """

    def __init__(self, rows: DataFrame, partition_col: Column):
        spark = rows.sparkSession
        folder = Folder(spark, make_scratch_path(spark, "replay"))
        self._waiting = folder / "waiting"
        self._released = (folder / "released").create()
        write_parquet(
            rows.withColumn(_PART, partition_col), self._waiting.path, by=_PART
        )
        self.stream = spark.readStream.schema(rows.schema).parquet(
            self._released.path, recursiveFileLookup=True
        )
        self.run = Run((folder / "checkpoint").path, interval="0 seconds")

    @classmethod
    def by_period(
        cls, rows: DataFrame, timestamp_col: str, length: timedelta
    ) -> Replay:
        """Create a replay with one partition per epoch-aligned period of ``timestamp_col``, which must be non-null."""
        return cls(rows, period_number(timestamp_col, length))

    def release(self, partition: int) -> None:
        """Publish a partition to the stream, if it has any rows."""
        folder = self._waiting / f"{_PART}={partition}"
        if folder.exists():
            folder.move_to(self._released / str(partition))

    def play(self, query: StreamingQuery) -> Progress:
        """Run one micro-batch per partition through a query started with ``stream`` and ``run``, then stop it."""
        progress = Progress()
        try:
            for partition in sorted(
                int(name.partition("=")[2]) for name in self._waiting.names(f"{_PART}=")
            ):
                self.release(partition)
                # The first call can return early if a poll listed the directory just before the partition was published.
                query.processAllAvailable()
                query.processAllAvailable()
                progress.catch_up(query)
        finally:
            query.stop()
        return progress
