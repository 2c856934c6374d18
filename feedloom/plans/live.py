"""Plans for streaming sessionization, joins, alerts and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans import sql
from feedloom.plans.workspace import create_run, create_warehouse
from feedloom.sources.dataset import Inputs, open_inputs
from feedloom.streaming.alerts import VIRAL_ALERTS, start_alerts
from feedloom.streaming.matching import RETWEET_MATCHES, start_matching
from feedloom.streaming.runner import follow
from feedloom.streaming.sessions import current_sessions, start_sessions
from feedloom.streaming.trends import current_trends, start_trends


def retweet_sessions_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sessionize each account's streamed retweets, starting a new session after a gap of more than 30 minutes."""
    warehouse = create_warehouse(spark)
    follow(
        start_sessions(
            open_inputs(spark, inputs).message_stream(), warehouse, create_run(spark)
        )
    )
    return current_sessions(warehouse)


RETWEET_SESSIONS_STREAM_SQL = f"""{sql.WITH_MESSAGES},
paused AS (
    SELECT user_id, created_at,
           epoch(created_at) - epoch(lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)) AS pause
    FROM new_retweets WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY created_at) AS session FROM paused)
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS retweets
FROM numbered GROUP BY user_id, session"""


def match_retweets_to_tweets_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join the retweet and tweet streams, keeping retweets created up to 24 hours after the original tweet."""
    data = open_inputs(spark, inputs)
    warehouse = create_warehouse(spark)
    follow(
        start_matching(
            data.message_stream(), data.message_stream(), warehouse, create_run(spark)
        )
    )
    return warehouse.table(RETWEET_MATCHES).read()


MATCH_RETWEETS_TO_TWEETS_STREAM_SQL = f"""{sql.WITH_MESSAGES}
SELECT r.id, r.original_id, r.user_id, t.user_id AS author_id,
       (epoch_us(r.created_at) - epoch_us(t.created_at)) // 1000000 AS delay_seconds
FROM new_retweets r JOIN new_tweets t ON t.id = r.original_id
WHERE r.created_at BETWEEN t.created_at AND t.created_at + INTERVAL 24 HOUR"""


def viral_alerts_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Emit an alert when an original tweet's streamed retweet count reaches 5, 50, 500 and so on."""
    warehouse = create_warehouse(spark)
    follow(
        start_alerts(
            open_inputs(spark, inputs).message_stream(), warehouse, create_run(spark)
        )
    )
    return warehouse.table(VIRAL_ALERTS).read()


VIRAL_ALERTS_STREAM_SQL = f"""{sql.WITH_MESSAGES}
SELECT original_id, row_number() OVER (PARTITION BY original_id ORDER BY {sql.ARRIVAL_ORDER}) AS milestone,
       id AS retweet_id, arrived_at
FROM new_retweets WHERE original_id IS NOT NULL QUALIFY regexp_full_match(milestone::VARCHAR, '50*')"""


def trending_hashtags_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top ten hashtags per hour from the streamed feed."""
    warehouse = create_warehouse(spark)
    follow(
        start_trends(
            open_inputs(spark, inputs).feed_line_stream(), warehouse, create_run(spark)
        )
    )
    return current_trends(warehouse)


TRENDING_HASHTAGS_STREAM_SQL = f"""{sql.WITH_FEED},
counts AS (
    SELECT {sql.time_bucket("created_at", 60)} AS hour_start, hashtag, count(*) AS statuses
    FROM tags WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY statuses DESC, hashtag))::INT AS position,
       hashtag, statuses
FROM counts QUALIFY position <= 10"""
