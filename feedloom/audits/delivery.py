"""Completeness and latency audits for message delivery to the broker and the tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import (
    HOUR,
    QUARTER_HOUR,
    floor_time,
    to_micros,
    period_number,
)
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.deltas import prefilter_by_delta
from feedloom.operators.gaps import find_gaps
from feedloom.operators.messages import flatten, parse_valid_messages
from feedloom.operators.stored import union_per_topic
from feedloom.schemas import ARRIVAL_ORDER, TOPICS
from feedloom.sources.tables import Catalog


def count_late_arrivals(
    messages: DataFrame, thresholds_minutes: Sequence[int] = (0, 10, 60, 360, 1440)
) -> DataFrame:
    """Count ids per topic that first arrive more than each lateness threshold after their 15-minute window ends."""
    valid_messages = parse_valid_messages(
        _filter_known_topics(messages), {"created_at": "string"}
    )
    records = valid_messages.select(
        "topic", *ARRIVAL_ORDER, *flatten("document", ["id", "created_at"])
    )
    first_arrivals = first_per_key(records, ["topic", "id"], ARRIVAL_ORDER).filter(
        F.col("created_at").isNotNull()
    )

    lateness_micros = F.unix_micros("arrived_at") - (
        period_number("created_at", QUARTER_HOUR) + 1
    ) * to_micros(QUARTER_HOUR)
    is_late = lateness_micros > F.col("wait_minutes").cast("bigint") * to_micros(
        timedelta(minutes=1)
    )
    return (
        first_arrivals.withColumn(
            "wait_minutes", F.explode(F.lit(list(thresholds_minutes)))
        )
        .groupBy("topic", "wait_minutes")
        .agg(F.count("*").alias("ids"), F.count_if(is_late).alias("late"))
        .withColumn("late_share", F.col("late") / F.col("ids"))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges within each partition, and the time at which messages resumed."""
    gaps = find_gaps(
        messages.select("topic", *ARRIVAL_ORDER),
        ["topic", "partition_id"],
        "msg_offset",
    )
    return gaps.select(
        "topic",
        "partition_id",
        "first_missing",
        "last_missing",
        "missing",
        F.col("arrived_at").alias("resumed_at"),
    )


def summarize_partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, bytes, peak UTC-hour count and ``share`` of its topic's messages."""
    hourly_load = messages.groupBy(
        "topic", "partition_id", period_number("arrived_at", HOUR)
    ).agg(
        F.count("*").alias("in_hour"), F.sum(F.octet_length("msg_value")).alias("bytes")
    )
    partition_load = hourly_load.groupBy("topic", "partition_id").agg(
        F.sum("in_hour").alias("messages"),
        F.zeroifnull(F.sum("bytes")).alias("bytes"),
        F.max("in_hour").alias("peak_hour_messages"),
    )
    return partition_load.withColumn(
        "share", F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    )


def reconcile_published_ids(messages: DataFrame, catalog: Catalog) -> DataFrame:
    """Count published, stored and missing ids per topic and hour of first arrival."""
    valid_messages = parse_valid_messages(_filter_known_topics(messages), {})
    published_ids = valid_messages.groupBy(
        "topic", F.col("document.id").alias("id")
    ).agg(F.min("arrived_at").alias("arrived_at"))
    stored_ids, published_ids = prefilter_by_delta(
        union_per_topic(catalog, lambda table: table.select("id")),
        published_ids,
        ["id"],
    )
    return (
        published_ids.join(
            stored_ids.distinct().withColumn("is_stored", F.lit(True)),
            ["topic", "id"],
            "left",
        )
        .groupBy("topic", floor_time("arrived_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("published"), F.count("is_stored").alias("stored"))
        .withColumn("missing", F.col("published") - F.col("stored"))
    )


def _filter_known_topics(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("topic").isin(*TOPICS))
