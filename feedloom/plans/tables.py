"""Audits of the dataset's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.audits.backup import diff_backup
from feedloom.audits.tables import (
    health,
    find_decreased_totals,
    find_missing_references,
    outages,
)
from feedloom.operators.stored import union_per_topic
from feedloom.plans import sql
from feedloom.sources.dataset import Inputs, open_inputs


def stored_table_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report data quality issues caused by restarts, retries and bad messages in each stored table."""
    return union_per_topic(open_inputs(spark, inputs), health)


STORED_TABLE_HEALTH_SQL = f"""WITH {sql.STORED_ROWS_CTE},
marked AS (SELECT *, inserted_at > min(inserted_at) OVER (PARTITION BY topic, id) AS is_again FROM stored_rows)
SELECT topic, count(*) AS total_rows, count(*) - count(id) AS null_ids, count(*) - count(created_at) AS undated,
       count(DISTINCT id) AS distinct_ids, count(*) - count(DISTINCT marked) AS exact_copies,
       count(DISTINCT id) FILTER (is_again) AS reinserted_ids, max(inserted_at) AS last_inserted_at
FROM marked GROUP BY topic"""


def dangling_references(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find accounts and original tweets that are referenced by stored rows but were never stored."""
    data = open_inputs(spark, inputs)
    return find_missing_references(data.users(), data.tweets(), data.retweets())


DANGLING_REFERENCES_SQL = f"""WITH {sql.STORED_ROWS_CTE},
links AS (
    SELECT 'tweet_user' AS link, 'users' AS target, user_id AS missing_id, id, inserted_at FROM stored_tweets
    UNION ALL SELECT 'retweet_user', 'users', user_id, id, inserted_at FROM stored_retweets
    UNION ALL SELECT 'retweet_original', 'tweet', original_id, id, inserted_at FROM stored_retweets)
SELECT link, missing_id, count(DISTINCT id) AS referrers, min(inserted_at) AS first_inserted_at
FROM links ANTI JOIN stored_rows s ON s.topic = target AND s.id = missing_id
WHERE id IS NOT NULL AND missing_id IS NOT NULL GROUP BY ALL"""


def ingest_outages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find periods in which an ingest job wrote no rows, to identify what to backfill."""
    return union_per_topic(open_inputs(spark, inputs), outages)


INGEST_OUTAGES_SQL = f"""WITH {sql.STORED_ROWS_CTE},
active AS (SELECT DISTINCT topic, {sql.time_bucket("inserted_at")} AS gap_end FROM stored_rows)
SELECT topic, lag(gap_end) OVER (PARTITION BY topic ORDER BY gap_end) + INTERVAL 15 MINUTE AS gap_start, gap_end,
       ((epoch(gap_end) - epoch(gap_start)) / 900)::BIGINT AS windows
FROM active QUALIFY windows > 0"""


def tweet_backup_differences(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find missing rows, extra rows, count mismatches and changed values in the tweet table's backup."""
    data = open_inputs(spark, inputs)
    return diff_backup(data.tweets(), data.tweet_backup())


_TWEET_VALUE_COLUMNS = (
    "text",
    "retweet_count",
    "favorite_count",
    "lang",
    "retweeted",
    "created_at",
    "user_id",
)
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(t.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in _TWEET_VALUE_COLUMNS
)
TWEET_BACKUP_DIFFERENCES_SQL = f"""
WITH t AS (SELECT *, count(*) AS n FROM stored_tweets GROUP BY ALL),
b AS (SELECT *, count(*) AS n FROM backup_tweets GROUP BY ALL)
SELECT coalesce(t.id, b.id) AS id, coalesce(t.inserted_at, b.inserted_at) AS inserted_at,
       coalesce(t.n, 0) AS table_rows, coalesce(b.n, 0) AS backup_rows,
       if(t.n + b.n IS NULL, '', concat_ws(',', {_CHANGED_COLUMN_EXPRS})) AS changed,
       CASE WHEN b.n IS NULL THEN 'missing' WHEN t.n IS NULL THEN 'extra' WHEN changed <> '' THEN 'changed'
            WHEN t.n <> b.n THEN 'miscounted' END AS difference
FROM t FULL JOIN b ON t.id IS NOT DISTINCT FROM b.id AND t.inserted_at = b.inserted_at WHERE difference IS NOT NULL"""


def window_log_resets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find logged totals that decreased between batches, to identify windows that need recounting."""
    return find_decreased_totals(open_inputs(spark, inputs).window_log())


WINDOW_LOG_RESETS_SQL = """
SELECT DISTINCT l.topic, l.window_start, l.batch_id, l.count, e.batch_id AS earlier_batch_id, e.count AS earlier_count
FROM window_log l ASOF JOIN window_log e
  ON e.topic = l.topic AND e.window_start = l.window_start AND e.batch_id < l.batch_id
WHERE l.count < e.count"""
