"""Plans for analyzing the dataset's posting volume over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics import volume
from feedloom.operators.windows import get_latest_totals
from feedloom.plans import sql
from feedloom.plans.workspace import create_warehouse
from feedloom.sources.dataset import Inputs, open_inputs
from feedloom.sources.tables import save


def count_stored_windows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the rows in each stored table per 15-minute ``created_at`` window."""
    return volume.count_stored_rows_by_window(open_inputs(spark, inputs))


COUNT_STORED_WINDOWS_SQL = f"WITH {sql.STORED_ROWS_CTE} {sql.build_window_count_query('stored_rows', by='topic')}"


def window_log_latest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compact the append-only log into a table of the latest count for each window."""
    latest_totals = get_latest_totals(
        open_inputs(spark, inputs).window_log(), by=["topic"]
    )
    return save(create_warehouse(spark), "current_window", latest_totals)


WINDOW_LOG_LATEST_SQL = """
SELECT DISTINCT ON (topic, window_start) topic, window_start, window_end, count, batch_id,
       count(DISTINCT batch_id) OVER (PARTITION BY topic, window_start) AS versions
FROM window_log ORDER BY topic, window_start, batch_id DESC"""


def window_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up the logged 15-minute counts by hour, day and month, including each period's peak."""
    return volume.roll_up_window_totals(
        get_latest_totals(open_inputs(spark, inputs).window_log(), by=["topic"])
    )


WINDOW_ROLLUP_SQL = f"""
WITH grains AS (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM ({WINDOW_LOG_LATEST_SQL}))
SELECT topic, grain, timezone('UTC', date_trunc(grain, timezone('UTC', window_start))) AS period_start,
       sum(count)::BIGINT AS total, count(*) AS windows, max(count) AS peak_count,
       first(window_start ORDER BY count DESC, window_start) AS peak_start
FROM grains GROUP BY ALL"""


def window_bursts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count retweets per 15-minute window and flag counts far above the trailing 24-hour baseline."""
    return volume.detect_bursts(open_inputs(spark, inputs).retweets())


WINDOW_BURSTS_SQL = f"""WITH {sql.STORED_CTES}, counts AS ({sql.build_window_count_query("retweets")})
SELECT w.window_start, w.count, coalesce(sum(e.count), 0) / 96 AS baseline,
       baseline > 0 AND w.count >= 4 * baseline AS is_burst
FROM counts w LEFT JOIN counts e
  ON e.window_start < w.window_start AND e.window_start >= w.window_start - INTERVAL 24 HOUR
GROUP BY w.window_start, w.count"""


def language_mix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each language's tweet count, retweet count and share per 15-minute window."""
    data = open_inputs(spark, inputs)
    return volume.compute_language_shares(data.tweets(), data.retweets())


LANGUAGE_MIX_SQL = f"""WITH {sql.STORED_CTES},
posts AS (
    SELECT created_at, lang, false AS is_retweet FROM tweets UNION ALL SELECT created_at, lang, true FROM retweets),
counts AS (
    SELECT {sql.time_bucket("created_at")} AS window_start, coalesce(lang, 'und') AS lang,
           count(*) FILTER (NOT is_retweet) AS tweets, count(*) FILTER (is_retweet) AS retweets
    FROM posts WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT *, (tweets + retweets) / sum(tweets + retweets) OVER (PARTITION BY window_start) AS share FROM counts"""


def top_originals_per_hour(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the ten most retweeted original tweets for each hour."""
    return volume.get_top_originals(open_inputs(spark, inputs).retweets())


TOP_ORIGINALS_PER_HOUR_SQL = f"""WITH {sql.STORED_CTES},
counts AS (
    SELECT {sql.time_bucket("created_at", 60)} AS hour_start, original_id, count(*) AS retweets
    FROM retweets WHERE created_at IS NOT NULL AND original_id IS NOT NULL GROUP BY ALL)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY retweets DESC, original_id))::INT AS position,
       original_id, retweets, retweets / sum(retweets) OVER (PARTITION BY hour_start) AS share
FROM counts QUALIFY position <= 10"""
