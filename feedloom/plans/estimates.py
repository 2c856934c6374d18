"""Plans for sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics import estimates
from feedloom.operators.bloom import build_filter, probe_filter
from feedloom.operators.messages import parse_topic_records
from feedloom.plans.workspace import create_warehouse
from feedloom.schemas import TWEET
from feedloom.sources.dataset import Inputs, open_inputs
from feedloom.sources.tables import save


def approx_active_accounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of distinct active accounts per 15-minute window."""
    data = open_inputs(spark, inputs)
    return estimates.active_accounts(data.tweets(), data.retweets())


def approx_weekly_retweeters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate daily and rolling weekly retweeters per language from a saved table of daily sketches."""
    sketches = estimates.build_daily_account_sketches(
        open_inputs(spark, inputs).retweets()
    )
    return estimates.estimate_active_accounts(
        save(create_warehouse(spark), "retweeter_sketch", sketches)
    )


def approx_retweet_delay_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the daily median and tail quantiles of the delay between a tweet and its retweets."""
    data = open_inputs(spark, inputs)
    return estimates.estimate_delay_quantiles(data.retweets(), data.tweets())


def approx_heavy_originals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find heavy hitters: original tweets that account for at least 0.2% of all retweets."""
    return estimates.find_heavy_hitter_originals(open_inputs(spark, inputs).retweets())


def approx_seen_tweet_filter(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check each distinct ID in the tweet topic against a saved Bloom filter of stored tweet IDs."""
    data = open_inputs(spark, inputs)
    bloom_filter = save(
        create_warehouse(spark), "tweet_id_filter", build_filter(data.tweets(), "id")
    )
    incoming_ids = (
        parse_topic_records(data.messages(), TWEET, "id").select("id").distinct()
    )
    return probe_filter(incoming_ids, "id", bloom_filter, "maybe_stored")
