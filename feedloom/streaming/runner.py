"""Helpers for starting checkpointed streaming queries with a micro-batch writer and monitoring their progress."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedloom.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_shuffle_partitions,
)
from feedloom.sources.files import Folder
from feedloom.sources.scratch import materialize_with_metrics, temporary_scratch
from feedloom.sources.tables import Table

log = logging.getLogger(__name__)

# Seen ids are retained indefinitely, so store state on disk and checkpoint only the changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system the default manager is no safer than this one, and spawns subprocesses for every rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Spark rejects ranking on a stream because it would see only one micro-batch at a time, which is exactly what
# ``deduplicate_within_batch`` needs. The tests run the check on every stream with that one step omitted.
_RANKING_SETTINGS = {"spark.sql.streaming.unsupportedOperationCheck": "false"}
_POLL_SECONDS = 5
_RUN_MARKER_PREFIX = "run_no="


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger of a streaming query.

    With an ``interval`` such as ``"30 seconds"``, the query runs until stopped. Without one, it processes all
    available data and terminates. Either way, the next run with the same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def step(self, name: str) -> Run:
        """Return the ``Run`` for one query of a multi-query job, with its checkpoint nested under this one."""
        return replace(self, checkpoint=f"{self.checkpoint.rstrip('/')}/{name}")

    def launch(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with this checkpoint and trigger. Explicit session settings take precedence."""
        settings = {
            **_STATE_SETTINGS,
            **_RANKING_SETTINGS,
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
        }
        if Folder(spark, self.checkpoint).is_mounted():
            settings |= _MOUNTED_CHECKPOINT_SETTINGS
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(spark, settings):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``load`` is its idempotency key, which is stable across retries and differs between checkpoints."""

    rows: DataFrame
    id: int
    load: str


def start(
    rows: DataFrame,
    write_batch: Callable[[Batch], None],
    run: Run,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with every non-empty micro-batch of ``rows``, which it may read multiple times.

    Each micro-batch is materialized to a scratch table. This computes every partition once, as the state store requires
    even when a retried batch writes nothing. Unlike caching, it uses no heap regardless of partition size.
    """

    def materialize_and_write(batch: Batch) -> None:
        materialized, [row_count] = materialize_with_metrics(batch.rows, F.count("*"))
        if row_count:
            write_batch(replace(batch, rows=materialized))

    return _for_each_batch(rows, materialize_and_write, run, mode)


def start_stateless(
    rows: DataFrame, write_batch: Callable[[Batch], None], run: Run
) -> StreamingQuery:
    """Call ``write_batch`` with every micro-batch of a stateless stream, which needs no materialization."""
    return _for_each_batch(rows, write_batch, run, "append")


def start_appending(
    rows: DataFrame,
    table: Table,
    run: Run,
    mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> StreamingQuery:
    """Apply ``prepare`` to each micro-batch and append it idempotently, filling any ``LOG_ORDER`` columns of ``table``."""
    table.create()
    run_no = (
        _resolve_run_number(Folder(rows.sparkSession, run.checkpoint), table)
        if "run_no" in table.spec.columns
        else None
    )

    def append_batch(batch: Batch) -> None:
        log_order_cols = {"run_no": F.lit(run_no), "batch_id": F.lit(batch.id)}
        table.append(prepare(batch.rows).withColumns(log_order_cols), batch.load)

    return start(rows, append_batch, run, mode)


def _resolve_run_number(checkpoint_dir: Folder, table: Table) -> int:
    """Return the checkpoint's run number. A new checkpoint restarts batch ids, so it is assigned the next number."""
    if not checkpoint_dir.names(_RUN_MARKER_PREFIX):
        last_run_no = table.read().agg(F.max("run_no")).first()[0] or 0
        (checkpoint_dir / f"{_RUN_MARKER_PREFIX}{last_run_no + 1}").create()
    return int(
        checkpoint_dir.names(_RUN_MARKER_PREFIX)[0].removeprefix(_RUN_MARKER_PREFIX)
    )


def _for_each_batch(
    rows: DataFrame, write_batch: Callable[[Batch], None], run: Run, mode: str
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_scratch(batch_df.sparkSession):
            write_batch(Batch(batch_df, batch_id, f"{query_id}-{batch_id:010d}"))

    return run.launch(
        rows.sparkSession, rows.writeStream.outputMode(mode).foreachBatch(process_batch)
    )


@dataclass
class Progress:
    """Cumulative metrics for a streaming query since it was started."""

    batches: int = 0
    input_rows: int = 0
    late_rows: int = 0
    last_batch_id: int = -1

    def catch_up(self, query: StreamingQuery) -> None:
        """Log and accumulate the metrics of micro-batches completed since the last call."""
        for batch in query.recentProgress:
            if batch.batchId > self.last_batch_id and "addBatch" in batch.durationMs:
                late_rows = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in batch.stateOperators
                )
                log.info(
                    "batch %d: %d rows read, %d dropped as late",
                    batch.batchId,
                    batch.numInputRows,
                    late_rows,
                )
                self.batches += 1
                self.input_rows += batch.numInputRows
                self.late_rows += late_rows
                self.last_batch_id = batch.batchId


def follow(query: StreamingQuery, *upstream_queries: StreamingQuery) -> Progress:
    """Log a query's progress until it terminates. If it or an upstream query fails, stop them all and raise."""
    progress = Progress()
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            progress.catch_up(query)
            for upstream_query in upstream_queries:
                if error := upstream_query.exception():
                    raise error
    finally:
        for stream in (query, *upstream_queries):
            stream.stop()
    progress.catch_up(query)
    return progress
