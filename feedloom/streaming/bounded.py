"""Streaming jobs that use watermarks to keep their state bounded."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.dates import HOUR, QUARTER_HOUR, to_interval_string, to_micros
from feedloom.operators.messages import parse_topic_records
from feedloom.schemas import (
    ARRIVAL_ORDER,
    MESSAGE_COLUMNS,
    WINDOW_COUNT_COLUMNS,
    TableSpec,
    pick_columns,
    get_topic,
)
from feedloom.session import get_shuffle_partitions
from feedloom.sources.tables import Warehouse
from feedloom.streaming.dedupe import deduplicate_within_batch
from feedloom.streaming.runner import Run, start_appending

# Spark's watermark starts at the epoch and would immediately drop older rows, so event time is counted from year 1.
_YEAR_ONE_TO_EPOCH_OFFSET = date(1970, 1, 1) - date.min


def closed_windows_spec(topic: str) -> TableSpec:
    """Return the spec for ``<topic>_closed_window``, which holds each window's final count."""
    return TableSpec(
        f"{get_topic(topic).name}_closed_window",
        WINDOW_COUNT_COLUMNS,
        key=("window_start",),
    )


def deduplicated_records_spec(topic: str) -> TableSpec:
    """Return the spec for ``<topic>_passed``, which holds deduplicated records with their partitions and offsets."""
    columns = {
        **get_topic(topic).record_columns,
        **pick_columns(MESSAGE_COLUMNS, *ARRIVAL_ORDER),
    }
    return TableSpec(f"{topic}_passed", columns, key=("partition_id", "msg_offset"))


def start_closed_counts(
    messages: DataFrame,
    topic: str,
    warehouse: Warehouse,
    run: Run,
    wait: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Append each 15-minute window's distinct id count once, on seeing a record created ``wait`` after its end.

    The window and its ids are then evicted from state, and late records for it are dropped.
    ``Progress.late_rows`` counts the dropped records, including duplicates.
    """
    records = parse_topic_records(messages, get_topic(topic), "created_at").filter(
        F.isnotnull("created_at")
    )
    with_event_time = records.withColumn(
        "event_time", _shift_timestamp("created_at", _YEAR_ONE_TO_EPOCH_OFFSET)
    )
    # Every duplicate must reach the watermark check to be counted, so salt first to spread hot ids across tasks.
    salt = F.pmod(
        F.xxhash64(*ARRIVAL_ORDER), F.lit(get_shuffle_partitions(messages.sparkSession))
    ).alias("salt")
    watermarked = with_event_time.withWatermark("event_time", to_interval_string(wait))
    salted = watermarked.select(
        "id", F.window("event_time", to_interval_string(QUARTER_HOUR)), salt
    ).dropDuplicates()
    deduplicated = salted.dropDuplicates(["id", "window"])
    bounds = {
        f"window_{bound}": _shift_timestamp(
            f"window.{bound}", -_YEAR_ONE_TO_EPOCH_OFFSET
        )
        for bound in ("start", "end")
    }
    counts = deduplicated.groupBy("window").count().withColumns(bounds)
    return start_appending(counts, warehouse.table(closed_windows_spec(topic)), run)


def start_horizon_dedupe(
    messages: DataFrame,
    topic: str,
    warehouse: Warehouse,
    run: Run,
    horizon: timedelta = HOUR,
) -> StreamingQuery:
    """Append a topic's records, dropping those that arrive within ``horizon`` of an emitted record with the same id.

    The watermark uses arrival time, because a watermark on creation time would drop every old original tweet.
    """
    watermarked = parse_topic_records(messages, get_topic(topic)).withWatermark(
        "arrived_at", to_interval_string(horizon)
    )
    deduplicated = deduplicate_within_batch(
        watermarked, ["id"], ARRIVAL_ORDER
    ).dropDuplicatesWithinWatermark(["id"])
    return start_appending(
        deduplicated, warehouse.table(deduplicated_records_spec(topic)), run
    )


def _shift_timestamp(timestamp_col: str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_col) + to_micros(offset))
