"""Read-only commands that print or export their results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics.volume import count_stored_rows_by_window
from feedloom.audits import messages as audits
from feedloom.audits.tables import compare_with_copy
from feedloom.errors import UsageError
from feedloom.feed.chain import compare_counts
from feedloom.maintenance.copy import plain_copy
from feedloom.plans.catalog import discover_plans, get_plan
from feedloom.plans.deployment import Deployment
from feedloom.schemas import TOPICS, get_topic
from feedloom.sources.brokers import Broker
from feedloom.sources.tables import Warehouse
from feedloom.streaming.counts import (
    FEED_WINDOW_LOG,
    author_kind_totals,
    get_current_totals,
    window_log,
)
from feedloom.streaming.ingest import ingest_totals
from feedloom.streaming.sessions import current_sessions
from feedloom.streaming.trends import current_trends

_MAX_DISPLAY_ROWS = 50
_COUNT_VIEWS = {f"{topic}-counts": topic for topic in TOPICS}

# Maps each view name to a function that reads the current state from a stream's append-only log.
_CURRENT_VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "file-counts": lambda tables: get_current_totals(tables.table(FEED_WINDOW_LOG)),
    "author-kinds": author_kind_totals,
    "ingest": ingest_totals,
    "backups": compare_counts,
    "sessions": current_sessions,
    "trends": current_trends,
}


def preview(topic: str, broker: Broker, size: int = 20) -> None:
    """Print a topic's first valid messages as indented JSON."""
    for message in (
        audits.preview(broker.read([topic]), topic, size).orderBy("position").take(size)
    ):
        print(message.pretty)


def check(topic: str, broker: Broker, output: str | None = None) -> None:
    """Report a topic's unparseable messages and their content."""
    _write_or_show(
        audits.get_parse_failures(audits.check_parsing(broker.read([topic]), topic)),
        output,
    )


def count_stored(topic: str, tables: Warehouse, output: str | None = None) -> None:
    """Count the rows in a topic's table per 15-minute window of creation time."""
    _write_or_show(
        count_stored_rows_by_window(tables, [topic]).orderBy(
            "window_start", ascending=False
        ),
        output,
    )


def verify_copy(
    topic: str,
    tables: Warehouse,
    to: Warehouse | None = None,
    output: str | None = None,
) -> None:
    """Compare a topic's table with TOPIC_copy by day, listing mismatched days first."""
    table = tables.table(get_topic(topic).table)
    copy = (to or tables).table(plain_copy(topic))
    _write_or_show(
        compare_with_copy(table.read(), copy.read()).orderBy("is_equal", "day"), output
    )


def current(
    name: str,
    tables: Warehouse,
    minutes: int = 15,
    slide_minutes: int | None = None,
    output: str | None = None,
) -> None:
    """Show where a stream stands: TOPIC-counts, file-counts, author-kinds, ingest, backups, sessions or trends."""
    if name in _COUNT_VIEWS:
        length = timedelta(minutes=minutes)
        slide = timedelta(minutes=slide_minutes or minutes)
        _write_or_show(
            get_current_totals(
                tables.table(window_log(_COUNT_VIEWS[name], length, slide))
            ),
            output,
        )
    elif name in _CURRENT_VIEWS:
        _write_or_show(_CURRENT_VIEWS[name](tables), output)
    else:
        raise UsageError(
            f"unknown view {name!r}; expected one of {', '.join([*_COUNT_VIEWS, *_CURRENT_VIEWS])}"
        )


def plans() -> None:
    """List the plans that the report command can run."""
    for name, plan in sorted(discover_plans().items()):
        print(f"{name}: {plan.__doc__}")


def report(
    spark: SparkSession,
    name: str,
    data: str | None = None,
    feed: str | None = None,
    broker: Broker | None = None,
    tables: Warehouse | None = None,
    day: date | None = None,
    output: str | None = None,
) -> None:
    """Run a plan against its input feed files, broker and tables, or against a dataset folder."""
    plan = get_plan(name)
    if ("day" in inspect.signature(plan).parameters) != bool(day):
        raise UsageError(
            f"plan {name!r} takes no day" if day else f"plan {name!r} needs a day"
        )
    _write_or_show(
        plan(
            spark,
            data or Deployment(spark, feed, broker, tables),
            **({"day": day} if day else {}),
        ),
        output,
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    """Write all rows to a new Parquet folder if ``output`` is set, otherwise print the first rows."""
    if output:
        df.write.parquet(output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
