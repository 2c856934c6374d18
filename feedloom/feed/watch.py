"""Streaming jobs that consume a folder of feed files through ``stream_feed_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.feed.split import LINEAGE_COLUMNS, start_publishing
from feedloom.schemas import FEED_LINE_COLUMNS, FEED_ORDER, TOPICS, TableSpec
from feedloom.sources.brokers import FolderBroker
from feedloom.sources.feed_files import numbered
from feedloom.sources.tables import Table, Warehouse
from feedloom.streaming.counts import start_feed_counts
from feedloom.streaming.runner import Progress, Run, follow, start_stateless

FEED_LINES = TableSpec("feed_line", FEED_LINE_COLUMNS, key=FEED_ORDER)


def count_feed(lines: DataFrame, warehouse: Warehouse, run: Run) -> Progress:
    """Split the lines and count distinct ids per topic and 15-minute window into ``feed_window`` until the run ends.

    A streaming query has only one sink, and the split needs its own for the quarantine. The job therefore runs as
    two queries, connected by intermediate topics stored in the checkpoint folder.
    """
    broker = FolderBroker(
        lines.sparkSession, run.step("topics").checkpoint, extra_columns=LINEAGE_COLUMNS
    )
    split_query = start_publishing(lines, broker, warehouse, run.step("split"))
    if run.interval is None:
        follow(split_query)
    return follow(
        start_feed_counts(broker.subscribe(TOPICS), warehouse, run.step("count")),
        split_query,
    )


def start_landing(lines: DataFrame, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Stream raw lines with their line numbers into ``feed_line``, for jobs that need undeclared fields."""
    table = warehouse.table(FEED_LINES).create()
    return start_stateless(
        lines, lambda batch: land_lines(batch.rows, table, batch.load), run
    )


def land_lines(lines: DataFrame, table: Table, load_id: str | None = None) -> None:
    """Add line numbers to scanned lines and append them to ``table``."""
    with numbered(lines) as numbered_lines:
        table.append(numbered_lines, load_id)
