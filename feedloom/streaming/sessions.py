"""Retweet sessionization, where arbitrarily late messages can extend or merge sessions.

Spark's session window either needs a watermark or re-emits every session in each micro-batch, and it shuffles an
account's rows to one task without pre-aggregation. Instead, time is bucketed into slots as long as the session gap.
Retweets in one slot always share a session, so the stream keeps a plain aggregate per account and slot and logs
only the slots that change. Sessions are built by merging consecutive slots.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.dates import to_micros, period_number
from feedloom.operators.dedupe import get_last_per_key
from feedloom.schemas import LOG_ORDER, RETWEET, TableSpec
from feedloom.sources.tables import Warehouse
from feedloom.streaming.dedupe import deduplicate_topic_records
from feedloom.streaming.runner import Run, start_appending

SESSION_GAP = timedelta(minutes=30)

SESSION_SLOTS = TableSpec(
    "retweet_session_slot",
    {
        "user_id": "bigint",
        "slot": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "retweets": "bigint",
        **LOG_ORDER,
    },
    key=("user_id", "slot", *LOG_ORDER),
)


def start_sessions(
    messages: DataFrame, warehouse: Warehouse, run: Run
) -> StreamingQuery:
    """Log retweet aggregates per account and time slot, from which ``current_sessions`` derives sessions."""
    retweets = deduplicate_topic_records(
        messages, RETWEET, "created_at", "user_id"
    ).dropna(subset=["created_at", "user_id"])
    slots = retweets.groupBy(
        "user_id", period_number("created_at", SESSION_GAP).alias("slot")
    ).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count("*").alias("retweets"),
    )
    return start_appending(slots, warehouse.table(SESSION_SLOTS), run, mode="update")


def current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each account's sessions so far: sequences of retweets with no gap longer than 30 minutes."""
    slots = get_last_per_key(
        warehouse.table(SESSION_SLOTS).read(), ["user_id", "slot"], list(LOG_ORDER)
    )
    # Skew is limited because an account has at most 48 slots per day, regardless of its retweet volume.
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(user_window)
    )
    flagged = slots.withColumn("follows_pause", gap_micros > to_micros(SESSION_GAP))
    sessions = flagged.withColumn(
        "session", F.count_if("follows_pause").over(user_window)
    ).groupBy("user_id", "session")
    return sessions.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("retweets").alias("retweets"),
    ).drop("session")
