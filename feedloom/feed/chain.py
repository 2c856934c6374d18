"""End-to-end pipeline from feed files to tables and counts, runnable as one job whenever new files arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.feed.split import start_publishing
from feedloom.maintenance.copy import copy_table, plain_copy
from feedloom.operators.stored import union_all
from feedloom.operators.windows import count_per_window
from feedloom.schemas import TOPICS
from feedloom.session import run_concurrently
from feedloom.sources.brokers import Broker
from feedloom.sources.tables import Warehouse
from feedloom.streaming.counts import get_current_totals, start_counts, window_log
from feedloom.streaming.ingest import start_ingest_all
from feedloom.streaming.runner import Run, follow


def catch_up(
    lines: DataFrame, broker: Broker, warehouse: Warehouse, checkpoint: str
) -> None:
    """Publish new files from ``stream_feed_files``, then ingest and count the topics concurrently."""
    run = Run(checkpoint)

    def count_topic(topic: str) -> None:
        follow(
            start_counts(
                broker.subscribe([topic]), topic, warehouse, run.step(f"count-{topic}")
            )
        )

    follow(start_publishing(lines, broker, warehouse, run.step("split")))
    run_concurrently(
        lines.sparkSession,
        lambda: follow(
            start_ingest_all(broker.subscribe(TOPICS), warehouse, run.step("ingest"))
        ),
        *(partial(count_topic, topic) for topic in TOPICS),
    )


def back_up_tables(warehouse: Warehouse) -> None:
    """Overwrite each ``<topic>_copy`` table with the contents of its source table."""
    for topic in TOPICS:
        copy_table(warehouse, topic, warehouse, replace=True)


def get_latest_window_counts(warehouse: Warehouse) -> DataFrame:
    """Return the latest logged ``count`` for each ``topic`` and window."""
    totals_by_topic = {
        topic: get_current_totals(warehouse.table(window_log(topic)))
        for topic in TOPICS
    }
    return union_all(
        totals.withColumn("topic", F.lit(topic))
        for topic, totals in totals_by_topic.items()
    )


def compare_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``stream_count`` and the backup's ``batch_count`` per topic and window. The two should match."""
    backups = union_all(
        warehouse.table(plain_copy(topic)).read().withColumn("topic", F.lit(topic))
        for topic in TOPICS
    )
    stream_counts = get_latest_window_counts(warehouse).withColumnRenamed(
        "count", "stream_count"
    )
    batch_counts = count_per_window(backups, by=["topic"]).withColumnRenamed(
        "count", "batch_count"
    )
    return stream_counts.join(
        batch_counts, ["topic", "window_start", "window_end"], "full"
    ).fillna(0)
