"""Batch commands for table maintenance."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession

from feedloom.feed.recover import append_original_authors, refresh_counters
from feedloom.maintenance.archive import DailyArchive
from feedloom.maintenance.compact import compact_table
from feedloom.maintenance.copy import copy_new_rows, copy_table
from feedloom.maintenance.expire import expire_rows
from feedloom.maintenance.history import write_profile_history
from feedloom.maintenance.merge import (
    USER_PROFILES,
    merge_new_records,
    seed_profiles,
    upsert_profiles,
)
from feedloom.maintenance.repair import republish_repaired
from feedloom.maintenance.republish import republish_table
from feedloom.maintenance.window_totals import WindowTotals
from feedloom.schemas import TWEET, USERS, get_topic
from feedloom.sources.brokers import Broker
from feedloom.sources.feed_files import read_feed_files
from feedloom.sources.tables import Warehouse


def copy(
    topic: str, tables: Warehouse, to: Warehouse | None = None, mode: str = "append"
) -> None:
    """Copy a topic's table to TOPIC_copy."""
    if mode == "incremental":
        copy_new_rows(tables, topic, to or tables)
    else:
        copy_table(tables, topic, to or tables, replace=mode == "replace")


def compact(topic: str, tables: Warehouse, to: Warehouse | None = None) -> None:
    """Rewrite a topic's table, deduplicating by id."""
    compact_table(tables, topic, to or tables)


def archive(
    spark: SparkSession, topic: str, tables: Warehouse, output: str, load_no: int
) -> None:
    """Load a topic's table into an archive partitioned by creation date."""
    DailyArchive(spark, output, topic).load(
        tables.table(get_topic(topic).table).read(), load_no
    )


def expire(tables: Warehouse, day: date) -> None:
    """Move rows inserted before the given day to TOPIC_archive, unless retained rows still reference them."""
    expire_rows(tables, tables, datetime.combine(day, time(), UTC))


def merge(topic: str, broker: Broker, tables: Warehouse) -> None:
    """Insert a topic's retained records whose ids are not yet in its table."""
    merge_new_records(broker.read([topic]), topic, tables)


def update_profiles(broker: Broker, tables: Warehouse) -> None:
    """Upsert each account's latest profile into the user_profile table, seeding it from the users table if empty."""
    if tables.table(USER_PROFILES).create().read().isEmpty():
        seed_profiles(tables.table(USERS.table).create().read(), tables)
    upsert_profiles(broker.read([USERS.name]), tables)


def update_counters(spark: SparkSession, feed: str, tables: Warehouse) -> None:
    """Update counters in the compacted tweet table with higher values from original tweets embedded in feed files."""
    refresh_counters(read_feed_files(spark, feed), tables.table(TWEET.table))


def update_totals(topic: str, tables: Warehouse, broker: Broker | None = None) -> None:
    """Add uncounted ids to TOPIC_window_total from a topic's table, or from its messages if a broker is given."""
    totals = WindowTotals(tables, topic)
    if broker:
        totals.add_messages(broker.read([topic]))
    else:
        totals.add_stored(tables.table(get_topic(topic).table).read())


def profile_history(broker: Broker, tables: Warehouse) -> None:
    """Rebuild the user_profile_history table from the users topic, with every version of each profile."""
    write_profile_history(broker.read([USERS.name]), tables)


def recover_authors(spark: SparkSession, feed: str, tables: Warehouse) -> None:
    """Append authors who appear only in the feed's embedded original tweets to the users table."""
    append_original_authors(read_feed_files(spark, feed), tables.table(USERS.table))


def republish(topic: str, tables: Warehouse, broker: Broker) -> None:
    """Republish the rows of a topic's table as messages."""
    republish_table(tables, topic, broker)


def repair(tables: Warehouse, broker: Broker) -> None:
    """Republish the quarantined messages that can be repaired."""
    republish_repaired(tables, broker)
