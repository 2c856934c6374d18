"""Commands that read feed files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedloom.feed import chain
from feedloom.feed.entities import TWEET_ENTITIES, tweet_entities
from feedloom.feed.split import backfill_tables, publish_folder, start_publishing
from feedloom.feed.watch import count_feed, start_landing
from feedloom.maintenance.merge import insert_missing
from feedloom.sources.brokers import Broker
from feedloom.sources.feed_files import (
    read_feed_files,
    report_hidden_files,
    scan_feed_files,
    stream_feed_files,
)
from feedloom.sources.tables import Warehouse
from feedloom.streaming.runner import Run, follow


def split(
    spark: SparkSession,
    feed: str,
    broker: Broker,
    tables: Warehouse,
    run: Run | None = None,
    batch_bytes: int = 0,
    whole: bool = False,
) -> None:
    """Publish user, tweet and retweet messages from all feed files with a manifest, or new files if checkpointed."""
    if run is None:
        publish_folder(spark, feed, broker, tables, whole=whole)
        return
    with _watch_feed(spark, feed, batch_bytes) as lines:
        follow(start_publishing(lines, broker, tables, run, whole=whole))


def catch_up(
    spark: SparkSession,
    feed: str,
    broker: Broker,
    tables: Warehouse,
    checkpoint: str,
    batch_bytes: int = 0,
) -> None:
    """Publish new feed files, then ingest and count all three topics."""
    with _watch_feed(spark, feed, batch_bytes) as lines:
        chain.catch_up(lines, broker, tables, checkpoint)


def backfill(spark: SparkSession, feed: str, tables: Warehouse) -> None:
    """Backfill the users, tweet and retweet tables directly from feed files."""
    backfill_tables(scan_feed_files(spark, feed), tables)


def entities(spark: SparkSession, feed: str, tables: Warehouse) -> None:
    """Extract tweet hashtags, mentions and URLs from feed files into the tweet_entity table."""
    insert_missing(
        tables.table(TWEET_ENTITIES), tweet_entities(read_feed_files(spark, feed))
    )


def count_files(
    spark: SparkSession, feed: str, tables: Warehouse, run: Run, batch_bytes: int = 0
) -> None:
    """Stream 15-minute counts of accounts, tweets and retweets from feed files into the feed_window table."""
    with _watch_feed(spark, feed, batch_bytes) as lines:
        count_feed(lines, tables, run)


def land(
    spark: SparkSession, feed: str, tables: Warehouse, run: Run, batch_bytes: int = 0
) -> None:
    """Stream raw feed lines and their line numbers into the feed_line table."""
    with _watch_feed(spark, feed, batch_bytes) as lines:
        follow(start_landing(lines, tables, run))


@contextmanager
def _watch_feed(
    spark: SparkSession, feed: str, batch_bytes: int
) -> Iterator[DataFrame]:
    """Yield a streaming DataFrame of a folder's lines. Skipped files are reported on entry and on exit."""
    lines = stream_feed_files(
        spark, feed, **({"maxBytesPerTrigger": str(batch_bytes)} if batch_bytes else {})
    )
    try:
        yield lines
    finally:
        report_hidden_files(spark, feed)
