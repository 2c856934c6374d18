"""Backlog processing in bounded micro-batches, preserving which duplicate of an id comes first.

Spark's rate limits cap the number of files or offsets per partition, regardless of arrival time. Here an outer
stream reads all available messages and partitions them by arrival time span, in one pass without a shuffle. The job
then processes one span per micro-batch, oldest first, and checkpoints each one.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.errors import UsageError
from feedloom.functions.dates import period_number
from feedloom.sources.files import Folder, write_parquet
from feedloom.streaming.runner import Batch, Run, follow, start_stateless

Job = Callable[[DataFrame, Run], StreamingQuery]

_SPAN = "span"


def start_in_spans(
    messages: DataFrame, job: Job, run: Run, span: timedelta | None
) -> StreamingQuery:
    """Run ``job`` with one micro-batch per ``span`` of ``arrived_at``, or directly on ``messages`` if no span is given.

    A checkpoint cannot switch between the two modes, but the span length may change between runs.
    """
    spark = messages.sparkSession
    checkpoint_dir = Folder(spark, run.checkpoint)
    if (checkpoint_dir / ("metadata" if span else "released")).exists():
        raise UsageError(
            f"this checkpoint was started {'without' if span else 'with'} a span for its micro-batches"
        )
    if not span:
        return job(messages, run)
    input_dir = (checkpoint_dir / "released").create()
    ordered_messages = spark.readStream.schema(messages.schema).parquet(
        input_dir.path, recursiveFileLookup=True
    )

    def process_available() -> None:
        follow(job(ordered_messages, replace(run.step("job"), interval=None)))

    def process_backlog(batch: Batch) -> None:
        pending_dir = checkpoint_dir / "waiting" / batch.load
        if is_resumed := pending_dir.exists():
            process_available()
        else:
            with checkpoint_dir.staging() as staging:
                write_parquet(
                    batch.rows.withColumn(_SPAN, period_number("arrived_at", span)),
                    staging.path,
                    by=_SPAN,
                )
                staging.move_to(pending_dir)
        for name in sorted(
            pending_dir.names(f"{_SPAN}="), key=lambda name: int(name.partition("=")[2])
        ):
            # Spans written by this run are deleted once the job commits them. Spans left by an earlier run are kept.
            retained_dir = nullcontext(
                input_dir / f"{batch.load}-{name.partition('=')[2]}"
            )
            with (
                retained_dir
                if is_resumed
                else input_dir.temporary(_SPAN, keep_on_failure=True)
            ) as target:
                (pending_dir / name).move_to(target)
                process_available()

    return start_stateless(messages, process_backlog, run.step("backlog"))
