"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.analytics.spread import delay_seconds, join_originals
from feedloom.functions.dates import utc_day
from feedloom.operators.stored import union_all
from feedloom.operators.windows import count_per_window

# 2 ** 14 HyperLogLog registers: at most 16 kB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_RANK_ACCURACY = 2000
_SKETCHES_PER_MERGE = 256


def active_accounts(tweets: DataFrame, retweets: DataFrame) -> DataFrame:
    """Estimate the number of distinct accounts that posted or retweeted in each 15-minute window."""
    posts = union_all(
        table.select("id", "user_id", "created_at") for table in (tweets, retweets)
    ).dropna()
    account_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", _REGISTER_BITS)
    )
    windows = count_per_window(posts, measures=[account_estimate.alias("accounts")])
    return windows.select("window_start", "window_end", "accounts")


def build_daily_account_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of posting accounts per language and UTC day."""
    valid_posts = posts.dropna(subset=["id", "user_id", "created_at"]).fillna(
        {"lang": "und"}
    )
    by_lang_and_day = valid_posts.groupBy("lang", utc_day("created_at").alias("day"))
    return by_lang_and_day.agg(
        F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch")
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct accounts using only the daily sketches."""
    exploded = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    estimates = exploded.groupBy("lang", F.date_add("day", "age").alias("day")).agg(
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
            "daily"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly"),
    )
    return estimates.filter(F.col("daily").isNotNull()).withColumn(
        "weekly", F.greatest("daily", "weekly")
    )


def estimate_delay_quantiles(retweets: DataFrame, tweets: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 retweet delay in seconds per UTC day, with a rank error of at most 0.05%."""
    joined = join_originals(retweets, tweets, "created_at", posted_at="created_at")
    delays = joined.withColumn(
        "delay", delay_seconds("created_at", "posted_at")
    ).filter(F.col("delay") >= 0)
    daily_stats = delays.groupBy(utc_day("created_at").alias("day")).agg(
        F.count("*").alias("retweets"),
        F.percentile_approx("delay", list(_QUANTILES.values()), _RANK_ACCURACY).alias(
            "quantiles"
        ),
    )
    return daily_stats.select(
        "day",
        "retweets",
        *(F.col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitter_originals(retweets: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the most frequent originals and estimate their row counts.

    Returns every original with at least ``share`` of all rows, and none with less than half of that.
    A frequent-items sketch with ``m`` counters is off by at most ``3.5 / m`` of the rows, here under ``share / 4``.
    """
    num_counters = F.lit(math.ceil(16 / share))
    max_candidates = F.lit(math.ceil(2 / share))
    valid_retweets = retweets.select("id", "original_id").dropna()
    # Merge the per-partition sketches in two stages so that the final task does not have to combine them all.
    partial_sketches = (
        valid_retweets.withColumn(
            "merge", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("merge")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("original_id"), num_counters
            ).alias("sketch"),
        )
    )
    # Group by a constant so that an empty table, which has no sketch to merge, produces no rows.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    frequent_items = merged_sketch.select(
        "rows",
        F.inline(
            F.call_function("approx_top_k_estimate", F.col("sketch"), max_candidates)
        ),
    )
    heavy_hitters = frequent_items.filter(
        F.col("count") >= 0.75 * share * F.col("rows")
    )
    return heavy_hitters.select(
        F.col("item").alias("original_id"), F.col("count").alias("retweets")
    )
