"""Plans for merging newer messages and feed lines into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feed.recover import append_original_authors, refresh_counters
from feedloom.maintenance.compact import compact_table
from feedloom.maintenance.history import write_profile_history
from feedloom.maintenance.merge import (
    USER_PROFILES,
    merge_new_records,
    seed_profiles,
    upsert_profiles,
    with_actions,
)
from feedloom.maintenance.window_totals import WindowTotals
from feedloom.plans import sql
from feedloom.plans.workspace import create_warehouse
from feedloom.schemas import USERS
from feedloom.sources.dataset import Inputs, open_inputs


def merge_new_retweets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Insert the topic's new retweets into the compacted table and return all rows with an ``is_new`` flag."""
    data = open_inputs(spark, inputs)
    warehouse = create_warehouse(spark)
    table = compact_table(data, "retweet", warehouse)
    merged = with_actions(
        table, merge_new_records(data.messages(), "retweet", warehouse)
    )
    return merged.withColumn("is_new", F.col("action") == "inserted").drop("action")


MERGE_NEW_RETWEETS_SQL = f"""{sql.WITH_MESSAGES}, {sql.STORED_CTES}
SELECT *, false AS is_new FROM retweets
UNION ALL
SELECT {sql.POST_COLUMNS}, now(), user_id, original_id, true FROM new_retweets ANTI JOIN retweets USING (id)"""


def upsert_user_profiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert profiles from the users topic and return each account's latest profile with its merge ``action``."""
    data = open_inputs(spark, inputs)
    warehouse = create_warehouse(spark)
    seed_profiles(data.users(), warehouse)
    return with_actions(
        warehouse.table(USER_PROFILES), upsert_profiles(data.messages(), warehouse)
    )


UPSERT_USER_PROFILES_SQL = f"""{sql.WITH_MESSAGES}, {sql.STORED_CTES},
versions AS (
    SELECT {sql.USER_COLUMNS}, inserted_at AS as_of, 'kept' AS action FROM users
    UNION ALL BY NAME
    SELECT {sql.USER_COLUMNS}, arrived_at AS as_of, partition_id, msg_offset,
           if(id IN (SELECT id FROM users), 'updated', 'inserted') AS action
    FROM valid WHERE topic = 'users')
SELECT DISTINCT ON (id) {sql.USER_COLUMNS}, as_of, action
FROM versions ORDER BY id, as_of DESC, partition_id DESC NULLS FIRST, msg_offset DESC"""


def upsert_tweet_counters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert tweet counters from the feed's embedded original tweets and return them with the merge ``action``."""
    data = open_inputs(spark, inputs)
    tweet_table = compact_table(data, "tweet", create_warehouse(spark))
    refreshed = with_actions(
        tweet_table, refresh_counters(data.feed_lines(), tweet_table)
    )
    return refreshed.select("id", "retweet_count", "favorite_count", "action")


UPSERT_TWEET_COUNTERS_SQL = f"""{sql.WITH_FEED}, {sql.STORED_CTES},
seen AS (
    SELECT {sql.integer("retweeted_status.id")} AS id, max({sql.integer("retweeted_status.retweet_count")}) AS shares,
           max({sql.integer("retweeted_status.favorite_count")}) AS likes
    FROM statuses WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, greatest(t.retweet_count, shares) AS retweet_count, greatest(t.favorite_count, likes) AS favorite_count,
       CASE WHEN t.inserted_at IS NULL THEN 'inserted'
            WHEN greatest(t.retweet_count, shares) IS DISTINCT FROM t.retweet_count
              OR greatest(t.favorite_count, likes) IS DISTINCT FROM t.favorite_count THEN 'updated'
            ELSE 'kept' END AS action
FROM tweets t FULL JOIN seen USING (id)"""


def upsert_window_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add the topic's new IDs to the stored tweets' 15-minute counts and return each window's total and increment."""
    data = open_inputs(spark, inputs)
    totals = WindowTotals(create_warehouse(spark), "tweet")
    totals.add_stored(data.tweets())
    totals.add_messages(data.messages())
    return totals.read()


UPSERT_WINDOW_COUNTS_SQL = f"""{sql.WITH_MESSAGES}, {sql.STORED_CTES},
counted AS (
    SELECT created_at, false AS is_new FROM tweets
    UNION ALL SELECT created_at, true FROM new_tweets ANTI JOIN tweets USING (id))
SELECT count(*) AS count, {sql.time_bucket("created_at")} AS window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) FILTER (is_new) AS added
FROM counted WHERE created_at IS NOT NULL GROUP BY ALL"""


def user_profile_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build an SCD Type 2 history of account profiles, with a validity interval for each version."""
    return write_profile_history(
        open_inputs(spark, inputs).messages(), create_warehouse(spark)
    ).read()


USER_PROFILE_HISTORY_SQL = f"""{sql.WITH_MESSAGES},
profiles AS (SELECT *, to_json(struct_pack({sql.PROFILE_COLUMNS}))::VARCHAR AS profile FROM valid WHERE topic = 'users'),
edits AS (
    SELECT * FROM profiles QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id ORDER BY {sql.ARRIVAL_ORDER}))
SELECT id, (row_number() OVER account)::INT AS version, {sql.PROFILE_COLUMNS},
       arrived_at AS valid_from, lead(arrived_at) OVER account AS valid_to
FROM edits WINDOW account AS (PARTITION BY id ORDER BY {sql.ARRIVAL_ORDER})"""


def recover_original_authors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backfill the users table with missing authors of embedded original tweets and return the appended rows."""
    data = open_inputs(spark, inputs)
    users_table = create_warehouse(spark).table(USERS.table)
    users_table.append(data.users())
    return append_original_authors(data.feed_lines(), users_table)


RECOVER_ORIGINAL_AUTHORS_SQL = f"""{sql.WITH_FEED},
embedded AS (SELECT file_name, line_no, json_extract(doc, '$.retweeted_status.user') AS doc FROM statuses),
authors AS (SELECT *, {sql.FIELD_PROJECTIONS}, {sql.feed_date()} AS created_at FROM embedded WHERE id IS NOT NULL)
SELECT DISTINCT ON (id) {sql.USER_COLUMNS}
FROM authors ANTI JOIN stored_users USING (id) ORDER BY id, file_name, line_no"""
