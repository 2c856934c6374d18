"""Plan inputs backed by a live deployment's data sources."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.errors import UsageError
from feedloom.feed.watch import FEED_LINES, land_lines
from feedloom.maintenance.copy import plain_copy
from feedloom.operators.stored import union_all
from feedloom.plans.workspace import create_warehouse
from feedloom.schemas import TOPICS, WINDOW_LOG_COLUMNS, TableSpec
from feedloom.sources.brokers import Broker
from feedloom.sources.dataset import FeedData
from feedloom.sources.feed_files import read_feed_files, scan_feed_files
from feedloom.sources.tables import Catalog, Source
from feedloom.streaming.counts import window_log

_Place = TypeVar("_Place")


@dataclass(frozen=True)
class Deployment(FeedData):
    """Inputs from a feed directory, a broker and a warehouse. Only the sources that a plan reads are required."""

    spark: SparkSession
    feed: str | None = None
    broker: Broker | None = None
    tables: Catalog | None = None

    def feed_lines(self) -> DataFrame:
        return read_feed_files(self.spark, _require_location(self.feed, "feed"))

    def feed_line_stream(self) -> DataFrame:
        landing_table = create_warehouse(self.spark).table(FEED_LINES)
        land_lines(
            scan_feed_files(self.spark, _require_location(self.feed, "feed")),
            landing_table,
        )
        return landing_table.stream()

    def messages(self, topic: str | None = None) -> DataFrame:
        return _require_location(self.broker, "broker").read(
            [topic] if topic else TOPICS
        )

    def message_stream(self) -> DataFrame:
        return _require_location(self.broker, "broker").subscribe(TOPICS)

    def table(self, spec: TableSpec) -> Source:
        return _require_location(self.tables, "tables").table(spec)

    def tweet_backup(self) -> DataFrame:
        return self.table(plain_copy("tweet")).read()

    def window_log(self) -> DataFrame:
        logs = (
            self.table(window_log(topic)).read().withColumn("topic", F.lit(topic))
            for topic in TOPICS
        )
        # The extracts use one monotonically increasing batch ID, so offset each run's IDs above all earlier runs.
        global_batch_id = F.shiftleft(
            F.coalesce("run_no", F.lit(1)).cast("bigint") - 1, 32
        ) + F.col("batch_id")
        return (
            union_all(logs)
            .withColumn("batch_id", global_batch_id)
            .select(*WINDOW_LOG_COLUMNS)
        )


def _require_location(location: _Place | None, name: str) -> _Place:
    if location is None:
        raise UsageError(f"this plan needs the {name}")
    return location
