"""Plans for streaming window counts."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.dates import HOUR, QUARTER_HOUR, floor_time
from feedloom.plans import sql
from feedloom.plans.workspace import create_run, create_warehouse
from feedloom.schemas import WINDOW_COUNT_COLUMNS
from feedloom.sources.dataset import Inputs, open_inputs
from feedloom.streaming import counts
from feedloom.streaming.bounded import closed_windows_spec, start_closed_counts
from feedloom.streaming.replay import Replay
from feedloom.streaming.runner import follow

log = logging.getLogger(__name__)


def count_users_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count accounts created per 15-minute window from the users topic."""
    return _count(spark, inputs, "users")


COUNT_USERS_STREAM_SQL = sql.WITH_MESSAGES + sql.build_window_count_query("new_users")


def count_tweets_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count distinct tweets created per 15-minute window from the tweet topic."""
    return _count(spark, inputs, "tweet")


COUNT_TWEETS_STREAM_SQL = sql.WITH_MESSAGES + sql.build_window_count_query("new_tweets")


def count_retweets_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count distinct retweets created per 15-minute window from the retweet topic."""
    return _count(spark, inputs, "retweet")


COUNT_RETWEETS_STREAM_SQL = sql.WITH_MESSAGES + sql.build_window_count_query(
    "new_retweets"
)


def count_sliding_windows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count retweets in one-hour windows that slide every 15 minutes."""
    return _count(spark, inputs, "retweet", length=HOUR, slide=QUARTER_HOUR)


COUNT_SLIDING_WINDOWS_SQL = f"""{sql.WITH_MESSAGES},
shifted AS (SELECT created_at, unnest([0, 15, 30, 45]) AS back FROM new_retweets WHERE created_at IS NOT NULL)
SELECT count(*) AS count, {sql.time_bucket("created_at")} - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end
FROM shifted GROUP BY ALL"""


def count_change_log(
    spark: SparkSession, inputs: Inputs, batch_period: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return the change log of tweet window counts, replaying one micro-batch per ``batch_period`` of arrival time."""
    warehouse = create_warehouse(spark)
    replay = Replay.by_period(
        open_inputs(spark, inputs).messages("tweet"), "arrived_at", batch_period
    )
    replay.play(counts.start_counts(replay.stream, "tweet", warehouse, replay.run))
    changes = warehouse.table(counts.window_log("tweet")).read()
    return changes.select(
        floor_time("last_arrived_at", batch_period).alias("batch_start"),
        *WINDOW_COUNT_COLUMNS,
    )


COUNT_CHANGE_LOG_SQL = f"""{sql.WITH_MESSAGES},
batched AS (SELECT id, created_at, {sql.time_bucket("arrived_at", 360)} AS batch_start FROM new_tweets),
gains AS ({sql.build_window_count_query("batched", by="batch_start")})
SELECT batch_start, (sum(count) OVER (PARTITION BY window_start ORDER BY batch_start))::BIGINT AS count,
       window_start, window_end
FROM gains"""


def count_complete_snapshot(
    spark: SparkSession, inputs: Inputs, batch_period: timedelta = timedelta(days=7)
) -> DataFrame:
    """Replay the stored tweet table in insertion order and return the final complete snapshot of window counts."""
    warehouse = create_warehouse(spark)
    tweets = (
        open_inputs(spark, inputs).tweets().select("id", "created_at", "inserted_at")
    )
    replay = Replay.by_period(tweets, "inserted_at", batch_period)
    replay.play(counts.start_snapshots(replay.stream, "tweet", warehouse, replay.run))
    return warehouse.table(counts.window_snapshot_spec("tweet")).read()


COUNT_COMPLETE_SNAPSHOT_SQL = sql.build_window_count_query("stored_tweets")


def count_closed_windows(
    spark: SparkSession, inputs: Inputs, batch_period: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Replay the retweet topic with a ten-minute watermark and return the counts for closed windows."""
    warehouse = create_warehouse(spark)
    replay = Replay.by_period(
        open_inputs(spark, inputs).messages("retweet"), "arrived_at", batch_period
    )
    progress = replay.play(
        start_closed_counts(replay.stream, "retweet", warehouse, replay.run)
    )
    log.log(
        logging.WARNING if progress.late_rows else logging.INFO,
        "%d retweets dropped as late",
        progress.late_rows,
    )
    return warehouse.table(closed_windows_spec("retweet")).read()


def count_by_author_kind_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count streamed tweets per 15-minute window by the author's verification status in the stored users table."""
    data = open_inputs(spark, inputs)
    warehouse = create_warehouse(spark)
    follow(
        counts.start_author_kind_counts(
            data.message_stream(), data.users(), warehouse, create_run(spark)
        )
    )
    return counts.author_kind_totals(warehouse)


COUNT_BY_AUTHOR_KIND_STREAM_SQL = f"""{sql.WITH_MESSAGES}, {sql.STORED_CTES},
kinds AS (
    SELECT t.id, t.created_at,
           CASE WHEN u.verified THEN 'verified' WHEN NOT u.verified THEN 'unverified' ELSE 'unknown' END AS author_kind
    FROM new_tweets t LEFT JOIN users u ON u.id = t.user_id)
{sql.build_window_count_query("kinds", by="author_kind")}"""


def _count(
    spark: SparkSession, inputs: Inputs, topic: str, **window: timedelta
) -> DataFrame:
    warehouse = create_warehouse(spark)
    follow(
        counts.start_counts(
            open_inputs(spark, inputs).message_stream(),
            topic,
            warehouse,
            create_run(spark),
            **window,
        )
    )
    return counts.get_current_totals(
        warehouse.table(counts.window_log(topic, **window))
    )
