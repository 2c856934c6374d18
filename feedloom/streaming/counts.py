"""Running counts per creation-time window.

An account can be years old when first seen, and an original tweet can arrive months late inside a retweet. These
jobs therefore set no watermark and count every record in its own window. See ``bounded`` for watermarked variants.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.dates import QUARTER_HOUR
from feedloom.operators.dedupe import get_last_per_key, get_latest_records
from feedloom.operators.deltas import prefilter_by_delta
from feedloom.operators.windows import count_per_window
from feedloom.schemas import (
    FEED_ORDER,
    LOG_ORDER,
    TWEET,
    WINDOW_COUNT_COLUMNS,
    TableSpec,
    get_topic,
)
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import Table, Warehouse
from feedloom.streaming.dedupe import deduplicate_stream, deduplicate_topic_records
from feedloom.streaming.runner import Run, start, start_appending


def _window_log_spec(name: str, *group_cols: str, **measures: str) -> TableSpec:
    columns = {
        **dict.fromkeys(group_cols, "string"),
        **WINDOW_COUNT_COLUMNS,
        **LOG_ORDER,
        **measures,
    }
    return TableSpec(name, columns, key=(*group_cols, "window_start", *LOG_ORDER))


FEED_WINDOW_LOG = _window_log_spec("feed_window", "topic")
AUTHOR_KIND_LOG = _window_log_spec("author_kind_window", "author_kind")


def window_log(
    topic: str, length: timedelta = QUARTER_HOUR, slide: timedelta | None = None
) -> TableSpec:
    """Return the spec for ``<topic>_window``. ``last_arrived_at`` is the latest arrival time of the counted records.

    Windows other than 15-minute tumbling windows get their own table, such as ``tweet_window_3600s_every_900s``.
    """
    spans = (length, slide or length)
    suffix = (
        ""
        if set(spans) == {QUARTER_HOUR}
        else "_every".join(f"_{span.total_seconds():.0f}s" for span in spans)
    )
    return _window_log_spec(
        f"{get_topic(topic).name}_window{suffix}", last_arrived_at="timestamp"
    )


def window_snapshot_spec(topic: str) -> TableSpec:
    """Return the spec for ``<topic>_window_snapshot``, which holds one row per window."""
    return TableSpec(
        f"{get_topic(topic).name}_window_snapshot",
        WINDOW_COUNT_COLUMNS,
        key=("window_start",),
    )


def start_counts(
    messages: DataFrame,
    topic: str,
    warehouse: Warehouse,
    run: Run,
    length: timedelta = QUARTER_HOUR,
    slide: timedelta | None = None,
) -> StreamingQuery:
    """Count a topic's distinct ids per window, and log the totals that each micro-batch updates."""
    records = deduplicate_topic_records(messages, get_topic(topic), "created_at")
    totals = count_per_window(
        records, length, slide, measures=[F.max("arrived_at").alias("last_arrived_at")]
    )
    return start_appending(
        totals, warehouse.table(window_log(topic, length, slide)), run, mode="update"
    )


def start_feed_counts(
    records: DataFrame, warehouse: Warehouse, run: Run
) -> StreamingQuery:
    """Count feed file records per topic and window into ``feed_window``, using the first occurrence of each id."""
    deduplicated = deduplicate_stream(
        records.select("topic", "id", "created_at", *FEED_ORDER),
        ["topic", "id"],
        FEED_ORDER,
    )
    return start_appending(
        count_per_window(deduplicated, by=["topic"]),
        warehouse.table(FEED_WINDOW_LOG),
        run,
        mode="update",
    )


def get_current_totals(log: Table) -> DataFrame:
    """Return each window's latest total from a log written by ``start_counts`` or ``start_feed_counts``."""
    *group_cols, window_start = (name for name in log.spec.key if name not in LOG_ORDER)
    return get_last_per_key(
        log.read(), [*group_cols, window_start], list(LOG_ORDER)
    ).select(*group_cols, *WINDOW_COUNT_COLUMNS)


def start_snapshots(
    rows: DataFrame, topic: str, warehouse: Warehouse, run: Run
) -> StreamingQuery:
    """Count a stream of stored rows per window, overwriting the topic's snapshot with all windows on each micro-batch."""
    snapshot = warehouse.table(window_snapshot_spec(topic)).create()
    return start(
        count_per_window(rows),
        lambda batch: snapshot.replace(batch.rows),
        run,
        mode="complete",
    )


def start_author_kind_counts(
    messages: DataFrame, users: DataFrame, warehouse: Warehouse, run: Run
) -> StreamingQuery:
    """Log the number of new tweets in each micro-batch per window and ``author_kind``.

    The kind is ``verified``, ``unverified`` or ``unknown``, based on the author's latest row in ``users`` at job
    start. Tweets are pre-aggregated per author, so a high-volume account adds only one row per window to the join.
    """
    authors = materialize(
        get_latest_records(users, "verified").withColumnRenamed("id", "user_id")
    )
    author_kind = (
        F.when(F.col("verified"), "verified")
        .when(~F.col("verified"), "unverified")
        .otherwise("unknown")
    )

    def count_by_author_kind(tweets: DataFrame) -> DataFrame:
        active_authors, counts = prefilter_by_delta(
            authors, count_per_window(tweets, by=["user_id"]), ["user_id"]
        )
        return _sum_per_kind(
            counts.join(active_authors, "user_id", "left").withColumn(
                "author_kind", author_kind
            )
        )

    tweets = deduplicate_topic_records(messages, TWEET, "created_at", "user_id")
    return start_appending(
        tweets, warehouse.table(AUTHOR_KIND_LOG), run, prepare=count_by_author_kind
    )


def author_kind_totals(warehouse: Warehouse) -> DataFrame:
    """Return tweet counts per window and author kind, from each window's latest ``start_author_kind_counts`` run."""
    latest_run = F.max("run_no").over(Window.partitionBy("window_start"))
    increments = (
        warehouse.table(AUTHOR_KIND_LOG).read().withColumn("latest_run", latest_run)
    )
    return _sum_per_kind(increments.filter("run_no <=> latest_run"))


def _sum_per_kind(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("author_kind", "window_start", "window_end").agg(
        F.sum("count").alias("count")
    )
    return totals.select("author_kind", *WINDOW_COUNT_COLUMNS)
