"""Enrich retweets with their original tweets and account profiles, and measure their spread.

Hot keys are detected directly on the stored table, which costs a single-column scan instead of a second deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import HOUR, to_micros
from feedloom.operators.dedupe import get_earliest_records, get_latest_records
from feedloom.operators.ordered import slice_ordered_groups
from feedloom.operators.skew import HotKeys, join_skewed
from feedloom.operators.stored import union_all
from feedloom.sources.scratch import materialize


def join_originals(
    retweets: DataFrame, tweets: DataFrame, *columns: str, **original_columns: str
) -> DataFrame:
    """Return each retweet's ``id``, ``original_id`` and ``columns``, joined to aliased columns of its original."""
    originals = _select_with_aliases(
        get_earliest_records(tweets), original_id="id", **original_columns
    )
    hot_keys = HotKeys.of(retweets, "original_id")
    return join_skewed(
        get_earliest_records(retweets, "original_id", *columns),
        originals,
        "original_id",
        hot=hot_keys,
    )


def delay_seconds(retweeted_at: str, posted_at: str) -> Column:
    """Return the delay between a post and its retweet, with both timestamps truncated to whole seconds."""
    return F.unix_seconds(retweeted_at) - F.unix_seconds(posted_at)


def enrich(retweets: DataFrame, tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per retweet with the original's text and author, and both accounts' latest screen names."""
    profiles = materialize(get_latest_records(users, "screen_name", "verified"))
    authors = _select_with_aliases(
        profiles, author_id="id", author_name="screen_name", author_verified="verified"
    )
    retweeters = _select_with_aliases(
        profiles, user_id="id", retweeter_name="screen_name"
    )
    originals = _select_with_aliases(
        get_earliest_records(tweets),
        original_id="id",
        author_id="user_id",
        original_text="text",
        posted_at="created_at",
    )

    # Join the text to the retweets last so that it is shuffled once per original rather than once per retweet.
    with_authors = join_skewed(
        originals, authors, "author_id", hot=HotKeys.of(tweets, "user_id")
    )
    deduped = get_earliest_records(retweets, "created_at", "user_id", "original_id")
    hot_accounts, hot_originals = HotKeys.of_each(retweets, "user_id", "original_id")
    with_retweeters = join_skewed(deduped, retweeters, "user_id", hot=hot_accounts)
    return join_skewed(
        with_retweeters, with_authors, "original_id", hot=hot_originals
    ).select(
        *deduped.columns,
        "retweeter_name",
        "author_id",
        "original_text",
        "author_name",
        "author_verified",
        delay_seconds("created_at", "posted_at").alias("delay_seconds"),
    )


def compute_spread_metrics(retweets: DataFrame, tweets: DataFrame) -> DataFrame:
    """Compute retweet, retweeter and first-hour counts, and the first, median and last retweet times per original.

    The median is the exact lower median, computed without moving all of an original's retweets into one task.
    """
    deduped = get_earliest_records(
        retweets, "original_id", "user_id", "created_at"
    ).filter(F.isnotnull("original_id"))
    originals = _select_with_aliases(
        get_earliest_records(tweets), original_id="id", original_created_at="created_at"
    )
    originals = originals.join(
        retweets.select("original_id").distinct(), "original_id", "left_semi"
    )

    # Originals have null created_at and id here, so they sort first and their timestamp forward-fills without a join.
    timelines = slice_ordered_groups(
        union_all([deduped, originals]), "original_id", ["created_at", "id"]
    )
    has_timestamp = F.isnotnull("created_at").cast("int")
    with_counts = timelines.with_running_total("so_far", has_timestamp).with_total(
        "dated", has_timestamp
    )
    with_posted_at = with_counts.with_previous(
        "posted_at", F.col("original_created_at")
    ).rows.filter(F.isnotnull("id"))

    delay_micros = F.unix_micros("created_at") - F.unix_micros("posted_at")
    in_first_hour = F.coalesce(
        (delay_micros >= 0) & (delay_micros < to_micros(HOUR)), F.lit(False)
    )
    return with_posted_at.groupBy("original_id").agg(
        F.count("*").alias("retweets"),
        F.count_distinct("user_id").alias("retweeters"),
        F.min("created_at").alias("first_at"),
        F.expr("min(created_at) FILTER (WHERE so_far * 2 >= dated)").alias("half_at"),
        F.max("created_at").alias("last_at"),
        F.sum(F.when(F.isnotnull("posted_at"), in_first_hour.cast("int"))).alias(
            "first_hour"
        ),
    )


def audience(retweets: DataFrame, users: DataFrame) -> DataFrame:
    """Sum retweeters' follower counts per original, as of when each account's first retweet of it was stored."""
    first_retweets = (
        get_earliest_records(retweets, "original_id", "user_id", "inserted_at")
        .dropna()
        .groupBy("user_id", "original_id")
        .agg(F.min("inserted_at").alias("inserted_at"))
    )
    profiles = users.select(
        F.col("id").alias("user_id"),
        "inserted_at",
        F.struct("followers_count").alias("profile"),
    )
    events = union_all(
        [first_retweets, profiles.filter(F.col("user_id").isNotNull()).distinct()]
    )

    # Profiles have a null original_id, so they sort before retweets with the same inserted_at.
    timelines = slice_ordered_groups(events, "user_id", ["inserted_at", "original_id"])
    with_profiles = timelines.with_previous("known", F.col("profile")).rows.filter(
        F.isnotnull("original_id")
    )
    return with_profiles.groupBy("original_id").agg(
        F.count("*").alias("retweeters"),
        F.count_if(F.isnull("known.followers_count")).alias("unknown_retweeters"),
        F.zeroifnull(F.sum("known.followers_count")).alias("audience"),
    )


def _select_with_aliases(rows: DataFrame, **columns: str) -> DataFrame:
    return rows.select(*(F.col(old).alias(new) for new, old in columns.items()))
