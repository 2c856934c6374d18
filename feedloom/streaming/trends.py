"""Streaming aggregation of the top hashtags per hour from feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.dates import HOUR, floor_time, parse_feed_date
from feedloom.operators.ranking import get_top_n_per_group
from feedloom.operators.statuses import HASHTAG_FIELDS, hashtags, statuses
from feedloom.schemas import FEED_ORDER, LOG_ORDER, TableSpec
from feedloom.sources.tables import Warehouse
from feedloom.streaming.dedupe import deduplicate_stream
from feedloom.streaming.runner import Run, start_appending

TRENDS_PER_HOUR = 10

TREND_LOG = TableSpec(
    "hashtag_trend",
    {"hour_start": "timestamp", "hashtag": "string", "statuses": "bigint", **LOG_ORDER},
    key=("hour_start", "hashtag", *LOG_ORDER),
)


def start_trends(lines_df: DataFrame, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Count distinct statuses per hour and hashtag, and log each micro-batch's top N updated counts per hour.

    Logging only the top N is sufficient because counts never decrease: a hashtag in an hour's current top N
    was also in the top N of the updated rows in the micro-batch that last updated it.
    """
    status = F.col("status")
    statuses_df = statuses(lines_df, {"created_at": "string", **HASHTAG_FIELDS}).select(
        *FEED_ORDER,
        "status.id",
        floor_time(parse_feed_date(status["created_at"]), HOUR).alias("hour_start"),
        hashtags(status).alias("hashtags"),
    )
    deduplicated_df = deduplicate_stream(statuses_df, ["id"], FEED_ORDER).filter(
        F.col("hour_start").isNotNull()
    )
    hashtags_df = deduplicated_df.select(
        "hour_start", F.explode("hashtags").alias("hashtag")
    )
    counts_df = hashtags_df.groupBy("hour_start", "hashtag").agg(
        F.count("*").alias("statuses")
    )
    return start_appending(
        counts_df,
        warehouse.table(TREND_LOG),
        run,
        mode="update",
        prepare=_get_top_hashtags,
    )


def current_trends(warehouse: Warehouse) -> DataFrame:
    """Return the current top ten hashtags per hour, breaking ties by hashtag in code point order."""
    log_df = warehouse.table(TREND_LOG).read()
    latest_counts_df = log_df.groupBy("hour_start", "hashtag").agg(
        F.max("statuses").alias("statuses")
    )
    return _get_top_hashtags(latest_counts_df).select(
        "hour_start", "position", "hashtag", "statuses"
    )


def _get_top_hashtags(counts: DataFrame) -> DataFrame:
    return get_top_n_per_group(
        counts, ["hour_start"], [F.desc("statuses"), "hashtag"], TRENDS_PER_HOUR
    )
