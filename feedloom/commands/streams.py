"""Commands that run checkpointed streaming queries over topics or tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.errors import UsageError
from feedloom.feed.watch import FEED_LINES
from feedloom.schemas import TOPICS, USERS, TableSpec, get_topic
from feedloom.sources.brokers import Broker
from feedloom.sources.tables import ParquetWarehouse, Warehouse
from feedloom.streaming.alerts import start_alerts
from feedloom.streaming.backlog import start_in_spans
from feedloom.streaming.bounded import start_closed_counts, start_horizon_dedupe
from feedloom.streaming.counts import (
    start_author_kind_counts,
    start_counts,
    start_snapshots,
)
from feedloom.streaming.ingest import start_ingest, start_ingest_all
from feedloom.streaming.matching import start_matching
from feedloom.streaming.runner import Run, follow
from feedloom.streaming.sessions import start_sessions
from feedloom.streaming.tail import (
    start_following,
    start_parse_check,
    start_showing,
    start_tail,
)
from feedloom.streaming.trends import start_trends


def ingest(
    broker: Broker,
    tables: Warehouse,
    run: Run,
    topic: str | None = None,
    batch_minutes: int = 0,
) -> None:
    """Stream one topic, or all three, into the corresponding tables, deduplicating by id."""
    job = partial(start_ingest, topic=topic) if topic else start_ingest_all
    _consume(
        broker.subscribe([topic] if topic else TOPICS), job, tables, run, batch_minutes
    )


def count(
    topic: str,
    broker: Broker,
    tables: Warehouse,
    run: Run,
    minutes: int = 15,
    slide_minutes: int | None = None,
    batch_minutes: int = 0,
) -> None:
    """Stream a topic's running counts per creation-time window into the TOPIC_window table."""
    length = timedelta(minutes=minutes)
    slide = timedelta(minutes=slide_minutes or minutes)
    job = partial(start_counts, topic=topic, length=length, slide=slide)
    _consume(broker.subscribe([topic]), job, tables, run, batch_minutes)


def count_closed(
    topic: str,
    broker: Broker,
    tables: Warehouse,
    run: Run,
    wait_minutes: int = 10,
    batch_minutes: int = 0,
) -> None:
    """Stream each final 15-minute count into the TOPIC_closed_window table after a grace period for late messages."""
    job = partial(
        start_closed_counts, topic=topic, wait=timedelta(minutes=wait_minutes)
    )
    _consume(broker.subscribe([topic]), job, tables, run, batch_minutes)


def count_author_kinds(
    broker: Broker, tables: Warehouse, run: Run, batch_minutes: int = 0
) -> None:
    """Stream 15-minute tweet counts by verified, unverified and unknown authors into the author_kind_window table."""
    job = partial(start_author_kind_counts, users=tables.table(USERS.table).read())
    _consume(broker.subscribe(["tweet"]), job, tables, run, batch_minutes)


def snapshot(topic: str, tables: Warehouse, run: Run) -> None:
    """Stream from a topic's table and maintain all of its 15-minute counts in the TOPIC_window_snapshot table."""
    follow(
        start_snapshots(
            _read_table_stream(tables, get_topic(topic).table), topic, tables, run
        )
    )


def dedupe(
    topic: str,
    broker: Broker,
    tables: Warehouse,
    run: Run,
    wait_minutes: int = 60,
    batch_minutes: int = 0,
) -> None:
    """Stream a topic into the TOPIC_passed table, deduplicating by id within a limited state retention period."""
    job = partial(
        start_horizon_dedupe, topic=topic, horizon=timedelta(minutes=wait_minutes)
    )
    _consume(broker.subscribe([topic]), job, tables, run, batch_minutes)


def sessions(
    broker: Broker, tables: Warehouse, run: Run, batch_minutes: int = 0
) -> None:
    """Sessionize the retweet stream by account."""
    _consume(broker.subscribe(["retweet"]), start_sessions, tables, run, batch_minutes)


def alerts(broker: Broker, tables: Warehouse, run: Run, batch_minutes: int = 0) -> None:
    """Stream an alert into the viral_alert table whenever an original tweet's retweet count reaches a milestone."""
    _consume(broker.subscribe(["retweet"]), start_alerts, tables, run, batch_minutes)


def match(broker: Broker, tables: Warehouse, run: Run, batch_minutes: int = 0) -> None:
    """Stream retweets that occur within a day after their original tweet into the retweet_match table."""
    if batch_minutes:
        combined_stream = broker.subscribe(["retweet", "tweet"])
        _consume(
            combined_stream,
            lambda df, **kwargs: start_matching(df, df, **kwargs),
            tables,
            run,
            batch_minutes,
        )
    else:
        follow(
            start_matching(
                broker.subscribe(["retweet"]), broker.subscribe(["tweet"]), tables, run
            )
        )


def trends(tables: Warehouse, run: Run) -> None:
    """Stream from the feed_line table and maintain the top ten hashtags per hour in the hashtag_trend table."""
    follow(start_trends(_read_table_stream(tables, FEED_LINES), tables, run))


def monitor(topic: str, broker: Broker, tables: Warehouse, run: Run) -> None:
    """Stream a topic's unparseable messages and their content into the TOPIC_failure table."""
    follow(start_parse_check(broker.subscribe([topic]), topic, tables, run))


def tail(name: str, broker: Broker, run: Run) -> None:
    """Print the raw messages of any topic as they arrive."""
    follow(start_tail(broker.subscribe([name]), name, run, truncate="false"))


def show(name: str, broker: Broker, run: Run, tables: Warehouse | None = None) -> None:
    """Format new messages from comma-separated topics as indented JSON; print them or write them to shown_message."""
    topics = name.split(",")
    messages = broker.subscribe(topics)
    follow(
        start_following(messages, topics, tables, run)
        if tables
        else start_showing(messages, run)
    )


def _consume(
    messages: DataFrame,
    start_query: Callable[..., StreamingQuery],
    tables: Warehouse,
    run: Run,
    batch_minutes: int,
) -> None:
    def start_job(stream: DataFrame, step_run: Run) -> StreamingQuery:
        return start_query(stream, warehouse=tables, run=step_run)

    follow(start_in_spans(messages, start_job, run, timedelta(minutes=batch_minutes)))


def _read_table_stream(tables: Warehouse, spec: TableSpec) -> DataFrame:
    if not isinstance(tables, ParquetWarehouse):
        raise UsageError(
            f"table {spec.name} can be followed in a folder, but not in a database"
        )
    return tables.table(spec).stream()
