"""Alerts for when an original tweet's retweet count reaches 5, 50, 500 and so on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.ordered import slice_ordered_groups
from feedloom.operators.skew import join_skewed
from feedloom.schemas import ARRIVAL_ORDER, RETWEET, TableSpec
from feedloom.sources.tables import Warehouse
from feedloom.streaming.dedupe import deduplicate_topic_records
from feedloom.streaming.runner import Batch, Run, start

MILESTONES = [5 * 10**power for power in range(19)]

VIRAL_ALERTS = TableSpec(
    "viral_alert",
    {
        "original_id": "bigint",
        "milestone": "bigint",
        "retweet_id": "bigint",
        "arrived_at": "timestamp",
    },
    key=("original_id", "milestone"),
)

# Tolerated backward clock skew between micro-batches, for instance when the job moves to another machine.
_CLOCK_ALLOWANCE = "1 hour"


def start_alerts(messages: DataFrame, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Append an alert with the triggering retweet for each milestone, in the micro-batch that reaches it.

    A single aggregation emits both the new retweets of a micro-batch and the updated totals of their originals. The
    totals stay in checkpointed state. Individual retweets carry the batch timestamp, so a watermark evicts them.
    """
    alerts = warehouse.table(VIRAL_ALERTS).create()

    def write_batch(batch: Batch) -> None:
        ordered_groups = slice_ordered_groups(
            _get_milestone_retweets(batch.rows), "original_id", ARRIVAL_ORDER
        )
        ranked = ordered_groups.with_running_total("place", F.lit(1)).rows
        running_totals = ranked.withColumn(
            "milestone", F.col("earlier") + F.col("place")
        )
        alerts.append(
            running_totals.filter(F.col("milestone").isin(MILESTONES)), batch.load
        )

    retweets = (
        deduplicate_topic_records(messages, RETWEET, "original_id")
        .dropna()
        .withColumnRenamed("id", "retweet_id")
    )
    retweet_struct = F.struct(
        "retweet_id", *ARRIVAL_ORDER, F.current_timestamp().alias("handled_at")
    )
    exploded = retweets.select(
        "original_id", F.inline(F.array(retweet_struct, F.lit(None)))
    )
    counts = (
        exploded.withWatermark("handled_at", _CLOCK_ALLOWANCE)
        .groupBy(*exploded.columns)
        .count()
    )
    return start(counts, write_batch, run, mode="update")


def _get_milestone_retweets(updates: DataFrame) -> DataFrame:
    """Return the new retweets of originals that cross a milestone, with the previous retweet count as ``earlier``."""
    is_retweet = F.col("retweet_id").isNotNull()
    totals = updates.groupBy("original_id").agg(
        F.max("count").alias("total"),
        (F.max("count") - F.count_if(is_retweet)).alias("earlier"),
    )
    crosses_milestone = F.exists(
        F.lit(MILESTONES), lambda x: (F.col("earlier") < x) & (x <= F.col("total"))
    )
    return join_skewed(
        updates.filter(is_retweet),
        totals.filter(crosses_milestone),
        "original_id",
        "inner",
    )
